with flags as (
    select
        installation_id,
        date_trunc('minute', timestamp_utc) as minute,
        unnest(['high_temp', 'low_pressure', 'high_pressure']) as alarm_type,
        unnest([alarm_high_temp, alarm_low_pressure, alarm_high_pressure]) as raised
    from sensor_measurements
),
islands as (
    select
        *,
        minute - to_minutes(
            dense_rank() over (partition by installation_id, alarm_type order by minute)
        ) as island
    from flags
    where raised
)
select
    installation_id,
    alarm_type,
    min(minute) as started_at,
    max(minute) as ended_at,
    count(distinct minute) as duration_min,
    date_diff(
        'minute',
        lag(ended_at) over (partition by installation_id, alarm_type order by started_at),
        started_at
    ) - 1 as quiet_min
from islands
group by installation_id, alarm_type, island
