"""Jobs that fit models to the readings using Spark aggregations and MLlib.

Predictive jobs use a time-based split: they train on data before a holdout period, use only
point-in-time features, and log evaluation metrics on the holdout period.
"""
