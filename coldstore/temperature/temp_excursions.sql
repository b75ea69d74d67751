with minutes as (
    select
        installation_id,
        date_trunc('minute', timestamp_utc) as minute,
        avg(temp_cabinet) - any_value(target_operation_temp) as deviation
    from sensor_measurements join installation_metadata using (installation_id)
    where is_active
    group by all
),
islands as (
    select
        *,
        if(deviation > 0, 'warm', 'cold') as direction,
        minute - to_minutes(
            row_number() over (partition by installation_id, direction order by minute)
        ) as island
    from minutes
    where abs(deviation) > 2
)
select
    installation_id,
    min(minute) as started_at,
    max(minute) as ended_at,
    direction,
    count(*) as duration_min,
    max(abs(deviation)) as peak_deviation,
    sum(abs(deviation) - 2) as degree_minutes
from islands
group by installation_id, direction, island
