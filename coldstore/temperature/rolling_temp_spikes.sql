select
    measurement_id,
    installation_id,
    timestamp_utc,
    temp_cabinet,
    avg(temp_cabinet) over recent as temp_30min_avg,
    temp_cabinet - temp_30min_avg as temp_deviation
from sensor_measurements
window recent as (
    partition by installation_id order by timestamp_utc, measurement_id rows 30 preceding
)
qualify abs(temp_deviation) > 5
