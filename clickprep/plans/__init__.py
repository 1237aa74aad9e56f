"""Whole jobs composed from the operators: ingestion, lake publishing, validation, features."""
