"""Structured Streaming jobs that update tables incrementally as reports and workbooks arrive.

Corrections can arrive weeks late, so no job sets a watermark, which would drop them. Row-level
state is therefore appended to a date-partitioned log instead of the state store, where it would
grow unbounded. Each micro-batch recomputes only the affected routes or vehicles on the affected
dates. This is idempotent, so replays and restarts are safe.
"""
