"""Default dates for date-dependent jobs.

No report reads the wall clock, so runs are reproducible. Every job takes its date as an
argument; these defaults describe the first quarter of centrally collected readings.
"""

from datetime import date, datetime

# Start of central collection; an earlier timestamp indicates an incorrect clock.
COLLECTION_START = datetime(2024, 1, 1)

# Logical run time for loads, checks and dashboards.
RUN_TIME = datetime(2024, 4, 1)

# Holdout period: models are trained on earlier data and evaluated on this period.
HOLD_OUT_START = datetime(2024, 3, 1)
HOLD_OUT_END = datetime(2024, 4, 1)

# First and last day of the consumption report.
REPORT_FIRST_DAY = date(2024, 1, 15)
REPORT_LAST_DAY = date(2024, 3, 15)

# Dashboards cover this day through REPORT_LAST_DAY.
DASHBOARD_FIRST_DAY = date(2024, 2, 1)

# The KPI month whose efficiency ratio is restated.
RESTATED_MONTH = date(2024, 2, 1)

# The day on which retention is enforced.
RETENTION_RUN_DATE = date(2026, 1, 31)
