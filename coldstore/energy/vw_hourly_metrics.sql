select
    installation_id,
    date_trunc('hour', timestamp_utc) as hour,
    avg(temp_cabinet) as avg_temp_cabinet,
    avg(columns('^(temp_(evaporator|suction|discharge|ambient)|pressure_.*)$')) as "avg_\1",
    avg(power_consumption_kw) as avg_power_kw,
    sum(energy_consumption_kwh) as total_energy_kwh,
    max(energy_consumption_kwh) - min(energy_consumption_kwh) as energy_delta_kwh,
    count(*) filter (compressor_status) / count(*) as compressor_utilization,
    count(*) filter (defrost_cycle_active) as defrost_minutes,
    count(*) filter (alarm_high_temp or alarm_low_pressure or alarm_high_pressure) as alarm_count
from sensor_measurements
where hour(timestamp_utc) in (0, 6, 12, 18)
group by 1, 2
