with restated as (
    select installation_id, report_month, energy_efficiency_ratio as ratio
    from (${kpi_month_update})
)
select
    'kpi_validation_report' as report,
    installation_id,
    report_month,
    row_number() over (order by report_month, installation_id) as position,
    kwh_per_sqm,
    if(ratio < 0.95, '🟢 Excelente', if(ratio < 1.05, '🟡 Normal', '🔴 Ineficiente')) as verdict
from (${kpi_validation_report}) join restated using (installation_id, report_month)
union all
select
    'efficiency_ranking',
    installation_id,
    report_month,
    row_number() over (order by efficiency_rank, installation_id, report_month),
    kwh_per_sqm_month,
    case
        when ratio < 0.9 then '🟢 Excelente (<10% del promedio)'
        when ratio < 1.1 then '🟡 Normal (±10% del promedio)'
        else '🔴 Ineficiente (>10% del promedio)'
    end
from (${efficiency_ranking}) join restated using (installation_id, report_month)
union all
select
    'improvement_opportunities',
    installation_id,
    report_month,
    row_number() over (order by improvement_potential desc, installation_id, report_month),
    current_kwh_per_sqm,
    recommendation
from (${improvement_opportunities})
