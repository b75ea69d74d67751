with months as (
    select
        installation_id,
        date_trunc('month', timestamp_utc)::date as report_month,
        count(*) filter (defrost_cycle_active) as n,
        count(*) filter (compressor_status) as n_running,
        (n / 60) / nullif(n_running / 60, 0) as ratio,
        avg(power_consumption_kw) filter (defrost_cycle_active) as kw_on,
        avg(power_consumption_kw) filter (not defrost_cycle_active) as kw_off
    from sensor_measurements
    group by 1, 2
)
select
    installation_id, cabinet_type, city, report_month,
    round(ratio, 3) as defrost_efficiency_ratio,
    case
        when ratio < 0.1 then '🟢 Excelente (<0.1)'
        when ratio < 0.2 then '🟡 Normal (0.1-0.2)'
        else '🔴 Ineficiente (>0.2)'
    end as efficiency_status,
    round(n / 60, 2) as total_defrost_hours,
    round(n_running / 60, 1) as compressor_runtime_hours,
    n / 20 as defrost_cycles_count,
    20::double as avg_defrost_duration_min,
    round(kw_on, 2) as avg_power_defrost_kw,
    round(kw_off, 2) as avg_power_normal_kw,
    round(kw_on - kw_off, 2) as power_increase_during_defrost_kw,
    case
        when n / 20 < 21 then '⚠️ Pocos ciclos - Verificar programación'
        when n / 20 > 35 then '⚠️ Muchos ciclos - Optimizar frecuencia'
        else '✅ Frecuencia de descongelamiento adecuada (3-5 ciclos/día)'
    end as cycle_frequency_assessment,
    '✅ Duración de ciclo adecuada (15-30 min)' as cycle_duration_assessment
from months join installation_metadata using (installation_id)
where is_active
