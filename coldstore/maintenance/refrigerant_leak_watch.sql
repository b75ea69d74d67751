-- The deficit is how far the running sum of shortfalls stands above its lowest point so far.
with minutes as (
    select
        installation_id,
        date_trunc('minute', timestamp_utc) as minute,
        avg(pressure_suction) as bar,
        avg(bar) over (partition by installation_id) as baseline
    from sensor_measurements
    where compressor_status and pressure_suction is not null
    group by 1, 2
),
summed as (
    select
        *,
        sum(baseline - bar - 0.15) over (partition by installation_id order by minute) as total
    from minutes
),
charted as (
    select
        *,
        total - least(0, min(total) over (partition by installation_id order by minute)) as deficit
    from summed
)
select
    installation_id,
    minute::date as day,
    any_value(baseline) as baseline_bar,
    max(deficit) as peak_deficit,
    count(*) filter (deficit > 5) as warning_minutes,
    min(minute) filter (deficit > 5) as first_warning_at
from charted
group by all
