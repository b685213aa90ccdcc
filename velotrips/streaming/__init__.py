"""Structured Streaming jobs: incremental ingestion of raw files and archives, running reports,
late-tolerant hourly windows and the ride-id upsert of corrections.

Every job runs with a checkpoint location; the file source records which files each micro-batch
took, and every sink is either Spark's exactly-once file sink or a ``foreachBatch`` writer that
replaces the output of its own batch id, so a replayed batch after a failure overwrites itself.
"""
