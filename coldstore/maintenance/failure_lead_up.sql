with readings as (
    select distinct *, alarm_high_temp or alarm_low_pressure or alarm_high_pressure as alarm
    from sensor_measurements
)
select
    failure_id,
    failure.installation_id,
    failed_at,
    count(measurement_id) as readings,
    count(*) filter (alarm) as alarm_readings,
    date_diff('microsecond', min(timestamp_utc) filter (alarm), failed_at) / 60e6
        as warning_lead_min,
    min(pressure_suction) as min_pressure_suction,
    max(pressure_discharge) as max_pressure_discharge,
    max(temp_discharge) as max_temp_discharge,
    avg(power_consumption_kw) as avg_power_kw
from equipment_failures as failure
left join readings
    on readings.installation_id = failure.installation_id
    and timestamp_utc >= failed_at - interval 2 hours
    and timestamp_utc < failed_at
group by 1, 2, 3
