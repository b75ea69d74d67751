with months as (
    select
        installation_id,
        cabinet_type,
        city,
        date_trunc('month', timestamp_utc)::date as report_month,
        target_operation_temp,
        count(*) filter (abs(temp_cabinet - target_operation_temp) > 2) as n_out,
        100 * n_out / count(*) as pct,
        avg(temp_cabinet) as mean,
        avg(abs(temp_cabinet - target_operation_temp)) as distance,
        stddev_samp(temp_cabinet) as sigma
    from sensor_measurements join installation_metadata using (installation_id)
    where is_active
    group by 1, 2, 3, 4, 5
)
select
    installation_id, cabinet_type, city, report_month,
    round(pct, 2) as temp_out_of_range_pct,
    if(pct < 5, '🟢 Excelente (<5%)', if(pct < 10, '🟡 Aceptable (5-10%)', '🔴 Problema (>10%)'))
        as compliance_status,
    round(n_out / 60, 1) as hours_out_of_range,
    round(mean, 2) as avg_temp_actual,
    target_operation_temp,
    round(distance, 2) as avg_deviation_celsius,
    round(sigma, 2) as temp_variability,
    case
        when pct > 10 then format('⚠️ Riesgo de pérdida de producto ({} horas)', (n_out + 30) // 60)
        when pct > 5 then '⚠️ Monitorear de cerca'
        else '✅ Control de temperatura adecuado'
    end as impact_assessment
from months
