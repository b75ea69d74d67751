with hours as (
    select
        installation_id,
        hour(timestamp_utc) as hour_of_day,
        target_operation_temp as target,
        avg(temp_cabinet) as mean,
        100 * count(*) filter (abs(temp_cabinet - target_operation_temp) > 2) / count(*) as pct
    from sensor_measurements join installation_metadata using (installation_id)
    group by all
)
select
    installation_id,
    hour_of_day,
    round(mean, 2) as avg_temp_cabinet,
    target as target_temp,
    round(mean - target, 2) as deviation,
    round(pct, 2) as out_of_range_pct,
    if(pct > 15, '🔴 Hora crítica', if(pct > 8, '🟡 Hora de atención', '🟢 Normal')) as hour_status
from hours
