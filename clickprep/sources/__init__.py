"""Readers and writers: delivered event files, the event lake, user snapshots and sinks."""
