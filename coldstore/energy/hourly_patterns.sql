with hours as (
    select
        installation_id,
        hour(timestamp_utc) as hour_of_day,
        avg(power_consumption_kw) as kw,
        avg(temp_cabinet) as inside,
        avg(temp_ambient) as outside,
        count(*) filter (alarm_high_temp or alarm_low_pressure or alarm_high_pressure) as n_alarm,
        count(*) as n
    from sensor_measurements
    group by all
),
usual as (select installation_id, avg(kw) as usual_kw from hours group by all)
select
    installation_id, cabinet_type, hour_of_day,
    round(kw, 2) as avg_power_kw,
    round(inside, 2) as avg_temp_cabinet,
    round(outside, 2) as avg_temp_ambient,
    round(100 * n_alarm / n, 2) as alarm_rate_pct,
    if(kw > 1.2 * usual_kw, '⚡ Hora pico', 'Normal') as consumption_pattern,
    if(abs(inside - target_operation_temp) > 3, '🌡️ Desviación térmica', 'OK') as temp_status
from hours join usual using (installation_id) join installation_metadata using (installation_id)
