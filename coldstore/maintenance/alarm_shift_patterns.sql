with marked as (
    select
        installation_id,
        cabinet_type,
        date_trunc('hour', timestamp_utc) as clock_hour,
        dayofweek(timestamp_utc) + 1 as day_of_week,
        hour(timestamp_utc) as h,
        if(h between 6 and 14, 'Mañana', if(h between 15 and 22, 'Tarde', 'Noche')) as shift,
        alarm_high_temp or alarm_low_pressure or alarm_high_pressure as alarm
    from sensor_measurements join installation_metadata using (installation_id)
),
counted as (
    select
        *,
        count(*) filter (alarm) over (partition by installation_id, clock_hour) as in_hour,
        count(*) filter (alarm) over (partition by installation_id, day_of_week, shift) as in_cell
    from marked
)
select
    cabinet_type,
    day_of_week,
    shift,
    count(*) as readings,
    count(*) filter (alarm) as alarm_readings,
    100 * alarm_readings / readings as alarm_rate_pct,
    count(distinct installation_id) filter (alarm) as stores_affected,
    count(distinct (installation_id, clock_hour)) filter (in_hour > 15) as critical_hours,
    first(installation_id order by in_cell desc, installation_id) filter (alarm) as worst_store
from counted
group by 1, 2, 3
