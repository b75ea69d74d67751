select
    count(*) as total_rows,
    count(distinct installation_id) as stores,
    avg(power_consumption_kw) as avg_power_kw,
    avg(temp_cabinet) as avg_temp_cabinet,
    100 * avg(compressor_status::int) as compressor_uptime_pct,
    count(*) filter (alarm_high_temp) as total_alarms_temp
from sensor_measurements
