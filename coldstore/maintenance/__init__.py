"""Alarm, equipment wear and failure analytics for the maintenance team."""
