"""Anomaly detection against per-store baselines.

Each detector aggregates per-store statistics, then joins them back onto the readings. This takes
two scans, but unlike a window it never shuffles all of a store's readings into a single task.
"""
