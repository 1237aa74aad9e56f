"""Incremental versions of the ingestion jobs, on Structured Streaming.

Delivered files land in a folder; each stream reads new files with a declared
schema, checkpoints its progress, and writes idempotently per micro-batch, so a
stop and restart neither loses nor repeats rows. Files are consumed oldest first
(by modification time), which is their arrival order.
"""
