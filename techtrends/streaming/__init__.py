"""Structured Streaming versions of the ingestion and mention jobs.

Every stream reads files as they land in a folder, keeps its progress in a
checkpoint, and writes either through Spark's exactly-once file sink or
through ``foreachBatch`` into folders keyed by batch id, overwritten on a
retry -- so a restarted or retried batch never adds rows twice.
"""
