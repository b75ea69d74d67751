${stream_hourly_metrics}
