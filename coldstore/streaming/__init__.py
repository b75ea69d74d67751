"""Structured Streaming jobs that incrementally update tables as data arrives.

Readings can arrive months late, and a faulty clock can produce a timestamp years in the future,
which would advance a watermark past all other data. These jobs therefore use no watermarks and
never drop late rows. State that stays small (one row per store or store-month) is kept in Spark's
state store. State that grows hourly is kept in day-partitioned tables, where each micro-batch
accesses only the partitions it affects.
"""
