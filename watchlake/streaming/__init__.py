"""Structured Streaming jobs that never drop late data and are exactly-once across restarts.

Events can arrive weeks late, so there are no watermarks. State with one row per key is kept in
Spark's state store. State that would be as large as the events themselves is kept in partitioned
tables instead, and the job reads only the partitions affected by each batch.
"""
