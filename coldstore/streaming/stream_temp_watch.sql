with placed as (
    select
        *,
        time_bucket(interval 10 minutes, timestamp_utc) - to_minutes(unnest([0, 10, 20]))
            as window_start
    from sensor_measurements join installation_metadata using (installation_id)
    where is_active and temp_cabinet is not null
)
select
    installation_id,
    window_start,
    count(*) as readings,
    avg(temp_cabinet) as avg_temp_cabinet,
    avg_temp_cabinet - any_value(target_operation_temp) as deviation
from placed
group by 1, 2
having abs(deviation) > 2
