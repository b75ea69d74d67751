"""Data quality monitoring: volume, timeliness and completeness."""
