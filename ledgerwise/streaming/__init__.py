"""Structured Streaming versions of the incremental jobs.

Each stream keeps running aggregates in Spark's state store (checkpointed, so a
restart resumes from saved progress) and writes every micro-batch's updated rows to
a change log partitioned by batch id. Replaying a batch after a failure overwrites
its own partition, so no row is lost or counted twice; the current table is the
latest row per key of the change log.
"""
