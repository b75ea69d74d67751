select
    installation_id,
    timestamp_utc,
    avg(power_consumption_kw) as power_kw,
    sum(coalesce(power_kw, 0) / 60) over (partition by installation_id order by timestamp_utc)
        as cumulative_kwh
from sensor_measurements
group by 1, 2
