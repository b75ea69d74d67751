with phased as (
    select
        *,
        case
            when door_open then 'open'
            when bool_or(door_open) over recent then 'after'
            else 'closed'
        end as door_phase
    from sensor_measurements
    window recent as (
        partition by installation_id order by timestamp_utc
        range between interval 10 minutes preceding and current row
    )
)
select
    installation_id,
    door_phase,
    count(*) as readings,
    avg(temp_cabinet) as avg_temp_cabinet,
    avg(power_consumption_kw) as avg_power_kw,
    avg_power_kw - max(if(door_phase = 'closed', avg_power_kw, null)) over (
        partition by installation_id
    ) as extra_power_kw
from phased
group by installation_id, door_phase
