with minutes as (
    select
        installation_id,
        date_trunc('minute', timestamp_utc) as minute,
        bool_or(compressor_status) as running,
        lag(running) over (partition by installation_id order by minute) as was_running
    from sensor_measurements
    where compressor_status is not null
    group by 1, 2
)
select
    installation_id,
    date_trunc('month', minute)::date as report_month,
    count(*) filter (running) as on_minutes,
    count(*) filter (not running) as off_minutes,
    count(*) filter (running and not was_running) as starts,
    (on_minutes + 60) // 120 as estimated_cycles,
    100 * on_minutes / count(*) as uptime_pct
from minutes
group by 1, 2
