"""Structured Streaming jobs that update tables incrementally.

Stores can be offline indefinitely, and late-arriving rows must still be processed. No watermark is safe, so the
state store could never evict a row. State that grows with ticket volume is therefore kept in tables partitioned
by week: each micro-batch reads and rewrites only the affected partitions.
"""
