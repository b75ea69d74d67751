with compared as (
    select *, energy_per_sqm as e, min(energy_per_sqm) over (partition by cabinet_type) as best
    from (${kpi_monthly}) join installation_metadata using (installation_id)
)
select
    installation_id,
    report_month,
    cabinet_type,
    round(e, 2) as current_kwh_per_sqm,
    round(best, 2) as best_practice_kwh_per_sqm,
    round(e - best, 2) as improvement_potential,
    round((e - best) * square_meters, 2) as monthly_savings_kwh,
    coalesce(
        if(alarm_count > 5, '⚠️ Revisar sistema - Muchas alarmas', null),
        if(temp_deviation_hours > 10, '⚠️ Ajustar setpoint de temperatura', null),
        if(compressor_cycles > 100, '⚠️ Demasiados ciclos - Revisar control', null),
        if(cop_estimated < 2, '⚠️ COP bajo - Mantenimiento requerido', null),
        '✅ Operación normal'
    ) as recommendation
from compared
where e > best
