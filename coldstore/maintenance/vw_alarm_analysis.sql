with hours as (
    select
        installation_id,
        date_trunc('hour', timestamp_utc) as hour,
        count(*) filter (alarm_high_temp) as warm,
        count(*) filter (alarm_low_pressure) as low,
        count(*) filter (alarm_high_pressure) as high,
        count(*) filter (alarm_high_temp or alarm_low_pressure or alarm_high_pressure) as n,
        avg(temp_cabinet) filter (alarm_high_temp) as degrees,
        avg(pressure_suction) filter (alarm_low_pressure) as bar,
        avg(power_consumption_kw) as kw,
        count(*) filter (compressor_status) / count(*) as running,
        count(*) filter (defrost_cycle_active) as defrosting
    from sensor_measurements
    group by all
)
select
    installation_id,
    hour,
    hour::date as date,
    hour(hour) as hour_of_day,
    ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][dayofweek(hour) + 1]
        as day_name,
    city,
    cabinet_type,
    warm as alarm_high_temp_count,
    low as alarm_low_pressure_count,
    high as alarm_high_pressure_count,
    n as total_alarms,
    round(n / 60, 2) as alarm_hours,
    if(n <= 5, '⚠️ Alarmas menores', if(n <= 15, '🟠 Alarmas moderadas', '🔴 Alarmas críticas'))
        as alarm_severity,
    if(warm > greatest(low, high), 'Temperatura', if(low > high, 'Presión Baja', 'Presión Alta'))
        as primary_alarm_type,
    round(degrees, 2) as temp_during_alarm,
    round(bar, 2) as pressure_during_alarm,
    round(kw, 2) as avg_power_kw,
    round(running * 100, 1) as compressor_uptime_pct,
    defrosting as defrost_minutes,
    if(hour_of_day between 6 and 14, 'Mañana', if(hour_of_day between 15 and 22, 'Tarde', 'Noche'))
        as shift
from hours left join installation_metadata using (installation_id)
where n > 0
