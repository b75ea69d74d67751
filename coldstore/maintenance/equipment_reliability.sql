with observed as (
    select
        installation_id,
        count(distinct date_trunc('minute', timestamp_utc)) as monitored,
        count(distinct date_trunc('minute', timestamp_utc))
            filter (alarm_high_temp or alarm_low_pressure or alarm_high_pressure) as alarming
    from sensor_measurements
    group by all
),
breakdowns as (
    select
        installation_id,
        date_diff('microsecond', failed_at, min(repaired_at) filter (repaired_at >= failed_at))
            / 60e6 as repair
    from equipment_failures
    group by installation_id, failed_at
),
broken as (
    select installation_id, count(*) as n, count(repair) as n_repairs, sum(repair) as repairing
    from breakdowns
    group by all
)
select
    controller_model,
    count(*) as stores,
    coalesce(sum(monitored), 0) / 60 as monitored_hours,
    coalesce(sum(alarming), 0) / 60 as alarm_hours,
    coalesce(sum(n), 0)::bigint as failures,
    monitored_hours / nullif(failures, 0) as hours_per_failure,
    sum(repairing) / nullif(sum(n_repairs), 0) as mean_repair_min
from installation_metadata
left join observed using (installation_id)
left join broken using (installation_id)
group by 1
