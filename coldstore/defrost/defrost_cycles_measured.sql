with islands as (
    select
        *,
        date_trunc('minute', timestamp_utc) as minute,
        minute - to_minutes(dense_rank() over (partition by installation_id order by minute))
            as island
    from sensor_measurements
    where defrost_cycle_active
)
select
    installation_id,
    min(minute) as started_at,
    count(distinct minute) as duration_min,
    date_diff(
        'minute',
        lag(started_at) over (partition by installation_id order by started_at),
        started_at
    ) as minutes_since_previous,
    max(temp_cabinet) as peak_temp_cabinet,
    case
        when duration_min < 15 then '⚠️ Ciclos muy cortos - Puede ser inefectivo'
        when duration_min > 30 then '⚠️ Ciclos muy largos - Revisar programación'
        else '✅ Duración de ciclo adecuada (15-30 min)'
    end as cycle_duration_assessment
from islands
group by installation_id, island
