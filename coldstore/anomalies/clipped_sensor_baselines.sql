with recursive kept as (
    select 0 as clips, *
    from (
        select
            installation_id,
            unnest(['power_consumption_kw', 'temp_cabinet']) as measure,
            unnest([power_consumption_kw, temp_cabinet]) as x
        from sensor_measurements
    )
    where x is not null
    union all
    select clips + 1, installation_id, measure, x
    from kept
    where clips < 5
    window series as (partition by installation_id, measure)
    qualify (abs(x - avg(x) over series) > 3 * nullif(stddev_samp(x) over series, 0)) is not true
),
stages as (
    select installation_id, measure, clips, count(*) as n, avg(x) as mean, stddev_samp(x) as sigma
    from kept
    group by all
)
select
    installation_id,
    measure,
    count(distinct n) - 1 as rounds,
    min(n) as kept_values,
    max(n) - min(n) as dropped_values,
    last(mean order by clips) as baseline_mean,
    last(sigma order by clips) as baseline_stddev
from stages
group by all
