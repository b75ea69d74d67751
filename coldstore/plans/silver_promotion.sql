select
    measurement_id,
    installation_id,
    timestamp_utc,
    case
        when (timestamp_utc between '2024-01-01' and '2024-04-01') is not true then 'timestamp'
        when (temp_cabinet between -40 and 10) is not true then 'temperature'
        when (power_consumption_kw >= 0) is not true then 'power'
        when (data_quality in ('good', 'suspect')) is not true then 'quality'
        else 'accepted'
    end as outcome
from sensor_measurements
