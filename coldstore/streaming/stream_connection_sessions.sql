with paused as (
    select
        *,
        timestamp_utc - lag(timestamp_utc) over series > interval 5 minutes as after_pause
    from sensor_measurements
    window series as (partition by installation_id order by timestamp_utc)
),
numbered as (
    select
        *,
        count(*) filter (after_pause) over (partition by installation_id order by timestamp_utc)
            as session
    from paused
)
select
    installation_id,
    min(timestamp_utc) as first_reading_at,
    max(timestamp_utc) as last_reading_at,
    count(*) as readings,
    count(*) filter (gateway_connection_status in ('offline', 'intermittent')) as degraded_readings
from numbered
group by installation_id, session
