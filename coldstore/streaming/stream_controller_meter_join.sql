with records as (
    select *, date_trunc('minute', timestamp_utc) as minute
    from (${gateway_buffer_split})
    join (select distinct message_id, gateway_id from gateway_messages) using (message_id)
),
frames as (
    select *, date_trunc('minute', polled_at) as minute
    from (${meter_frame_decode})
    join (select distinct frame_id, gateway_id from meter_frames) using (frame_id)
    where status = 'ok'
)
select
    message_id, record_index, frame_id, installation_id, minute, temp_cabinet, compressor_status,
    power_consumption_kw
from records join frames using (installation_id, gateway_id, minute)
