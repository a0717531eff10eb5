"""Continuous ingests with Structured Streaming.

Every query here keeps its progress in a checkpoint folder, so a restart
resumes where the last committed micro-batch ended.  Sinks are either Spark's
file sink (exactly-once through its commit log) or a ``foreachBatch`` merge
that is idempotent, so a micro-batch replayed after a failure changes nothing.
"""
