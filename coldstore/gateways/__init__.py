"""Decode the gateway feeds: record buffers, meter frames and CSV exports."""
