"""Structured Streaming versions of the jobs, reading Parquet files from landing directories.

Late rows must never be dropped, so watermarks cannot be used to evict state. State that grows with the data is
kept in date-partitioned tables instead. Each micro-batch looks up its keys in the partitions it touches, appends
new rows and rewrites a partition only if an existing row changes. Replaying it after a failure is idempotent.
"""
