with kpis as (
    select *, energy_per_sqm as e, energy_efficiency_ratio as ratio, compressor_runtime_hours as h
    from (${kpi_monthly})
)
select
    installation_id,
    report_month,
    cabinet_type,
    city,
    round(e, 2) as kwh_per_sqm_month,
    rank() over (order by e nulls first) as efficiency_rank,
    round(e / nullif((select min(e) from kpis), 0), 2) as ratio_vs_best,
    round(h, 1) as runtime_hours,
    compressor_cycles,
    round(h * 100 / 168, 1) as uptime_percentage,
    alarm_count,
    round(temp_deviation_hours, 1) as hours_out_of_range,
    round(data_completeness_pct, 1) as data_quality_pct,
    case
        when ratio < 0.9 then '🟢 Excelente (<10% del promedio)'
        when ratio < 1.1 then '🟡 Normal (±10% del promedio)'
        else '🔴 Ineficiente (>10% del promedio)'
    end as performance_category,
    round(avg_power_kw, 2) as avg_power_kw,
    round(cop_estimated, 2) as cop_estimated
from kpis join installation_metadata using (installation_id)
