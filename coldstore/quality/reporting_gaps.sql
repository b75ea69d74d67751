with covered as (
    select
        installation_id,
        date_trunc('minute', timestamp_utc) as minute,
        lead(minute) over (partition by installation_id order by minute) as resumed
    from sensor_measurements
    where timestamp_utc >= timestamp '2024-01-01' and timestamp_utc < timestamp '2024-04-01'
    group by 1, 2
)
select
    installation_id,
    minute + interval 1 minute as gap_start,
    coalesce(resumed, timestamp '2024-04-01') - interval 1 minute as gap_end,
    date_diff('minute', minute, gap_end) as missing_minutes,
    resumed is null as ongoing
from covered
where missing_minutes > 0
