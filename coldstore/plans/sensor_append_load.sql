with accepted as (
    select *, power_consumption_kw as sent_kw, if(sent_kw < 0, 0, sent_kw) as kw
    from sensor_uploads left join installation_metadata using (installation_id)
    where measurement_id is not null and installation_id is not null and timestamp_utc is not null
)
select
    measurement_id,
    installation_id,
    timestamp_utc,
    kw as power_consumption_kw,
    sum(sent_kw / 60) over (partition by installation_id order by timestamp_utc)
        as energy_consumption_kwh,
    kw * 1000 / (sqrt(3) * 220 * 0.88) / 3 as current_phase_a,
    current_phase_a as current_phase_b,
    current_phase_a as current_phase_c,
    abs(temp_cabinet - target_operation_temp) > 5 as alarm_high_temp,
    pressure_suction < 1.5 as alarm_low_pressure,
    pressure_suction > 4.5 as alarm_high_pressure,
    timestamp '2024-04-01' as ingestion_timestamp,
    coalesce(source_system, 'IoT_Gateway') as source_system,
    ventilator_state,
    condenser_state
from accepted
