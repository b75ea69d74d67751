select
    installation_id,
    date_trunc('hour', timestamp_utc) as hour,
    count(*) as readings,
    avg(temp_cabinet) as avg_temp_cabinet,
    avg(temp_ambient) as avg_temp_ambient,
    avg(pressure_suction) as avg_pressure_suction,
    avg(power_consumption_kw) as avg_power_kw,
    max(energy_consumption_kwh) - min(energy_consumption_kwh) as energy_delta_kwh,
    count(*) filter (compressor_status) / count(*) as compressor_utilization,
    count(*) filter (defrost_cycle_active) as defrost_minutes,
    count(*) filter (alarm_high_temp or alarm_low_pressure or alarm_high_pressure) as alarm_count
from sensor_measurements
group by all
