select
    installation_id, measurement_id, timestamp_utc, temp_cabinet, power_consumption_kw,
    compressor_status, gateway_connection_status,
    (alarm_high_temp or alarm_low_pressure or alarm_high_pressure) is true as any_alarm,
    abs(temp_cabinet - target_operation_temp) > 2 as out_of_range,
    date_sub('minute', timestamp_utc, timestamp '2024-04-01') as minutes_silent
from sensor_measurements left join installation_metadata using (installation_id)
where timestamp_utc <= timestamp '2024-04-01'
qualify row_number() over (
    partition by installation_id order by timestamp_utc desc, measurement_id desc
) = 1
