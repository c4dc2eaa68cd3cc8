"""Structured Streaming jobs that incrementally update output tables as source rows arrive.

Audits must accept arbitrarily late data, so watermarks cannot be used to evict Spark's state. State
is kept in the output tables instead: each micro-batch reads and rewrites only affected partitions.
"""
