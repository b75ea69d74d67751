select *
from (
    select
        message_id,
        (generate_subscripts(readings, 1) - 1)::int as record_index,
        installation_id,
        sent_at,
        unnest(readings, recursive := true)
    from (select distinct * from gateway_messages)
)
where timestamp_utc is not null
