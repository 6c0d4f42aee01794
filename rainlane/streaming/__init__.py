"""Structured Streaming jobs that update tables incrementally.

Readings can arrive weeks late and must not be dropped, so a watermark cannot be used to evict
entries from Spark's state store. These jobs keep their state in partitioned Parquet tables
instead. Each micro-batch reads only the affected partitions and records its batch ID in the
commit, so a batch replayed after a restart is detected and skipped.
"""
