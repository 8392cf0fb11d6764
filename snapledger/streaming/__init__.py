"""Structured Streaming jobs that incrementally update stored tables.

Late records must never be dropped, which rules out watermarks. Without a watermark, Spark's
state store would grow unbounded on the executors, so state is kept in the tables instead.
Each micro-batch is committed under its batch ID, which makes replays idempotent.
"""
