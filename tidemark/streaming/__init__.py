"""Structured Streaming versions of the incremental jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
started again with the same folder continues where it stopped.  Sinks are
either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` merge that is idempotent, so a micro-batch replayed after a
failure changes nothing.
"""
