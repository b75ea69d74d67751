with known as (
    select installation_id, date_trunc('minute', timestamp_utc) as at_minute, avg(temp_cabinet) as t
    from sensor_measurements
    where temp_cabinet between -40 and 10
    group by all
),
holes as (
    select
        *,
        lead(t) over series as next_t,
        date_diff('minute', at_minute, lead(at_minute) over series) - 1 as hole_minutes
    from known
    window series as (partition by installation_id order by at_minute)
    qualify hole_minutes between 1 and 30
)
select
    installation_id,
    at_minute + to_minutes(step) as minute,
    t + (next_t - t) * step / (hole_minutes + 1) as temp_cabinet,
    hole_minutes
from (select *, unnest(generate_series(1, hole_minutes)) as step from holes)
