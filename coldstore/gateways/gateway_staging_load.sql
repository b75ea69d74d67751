with r as (
    select *, date_trunc('minute', timestamp_utc) as minute from (${gateway_buffer_split})
    qualify row_number() over (
        partition by installation_id, minute order by message_id desc, record_index desc
    ) = 1
),
f as (
    select *, date_trunc('minute', polled_at) as minute from (${meter_frame_decode})
    where status = 'ok'
    qualify row_number() over (partition by installation_id, minute order by frame_id desc) = 1
),
l as (
    select *, date_trunc('minute', timestamp_utc) as minute from (${valid_export_lines})
    qualify row_number() over (partition by installation_id, minute order by line_id desc) = 1
),
staged as (
    select
        installation_id,
        minute as timestamp_utc,
        sha256(installation_id || '|' || date_diff('minute', timestamp '0001-01-01', minute))
            as measurement_id,
        coalesce(r.temp_cabinet, l.temp_cabinet) as temp_cabinet,
        r.pressure_suction,
        coalesce(f.power_consumption_kw, l.power_consumption_kw) as power_consumption_kw,
        coalesce(f.energy_consumption_kwh, l.energy_consumption_kwh) as energy_consumption_kwh,
        f.current_phase_a, f.current_phase_b, f.current_phase_c, f.voltage,
        coalesce(f.power_factor, l.power_factor) as power_factor,
        coalesce(r.compressor_status, l.compressor_status) as compressor_status,
        coalesce(r.defrost_cycle_active, l.defrost_cycle_active) as defrost_cycle_active,
        'IoT_Gateway' as source_system,
        timestamp '2024-04-01' as ingestion_timestamp
    from r full join f using (installation_id, minute) full join l using (installation_id, minute)
),
stored as (
    select distinct installation_id, date_trunc('minute', timestamp_utc) as timestamp_utc, true as there
    from sensor_measurements
)
select
    staged.*,
    case
        when timestamp_utc not between '2024-01-01' and ingestion_timestamp then 'timestamp'
        when (temp_cabinet between -40 and 10) is not true then 'temperature'
        when (power_consumption_kw >= 0) is not true then 'power'
        when there then 'present'
        else 'accepted'
    end as outcome
from staged left join stored using (installation_id, timestamp_utc)
