select *
from (${zscore_anomalies})
order by installation_id, timestamp_utc, power_kw nulls first, temp nulls first
limit 100
