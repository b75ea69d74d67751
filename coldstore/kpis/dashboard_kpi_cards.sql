select
    coalesce(strftime(report_month, '%Y-%m'), 'all') as period,
    count(distinct installation_id) as stores,
    sum(total_energy_kwh) as total_energy_kwh,
    sum(total_energy_kwh) * 0.15 as estimated_cost_usd,
    avg(energy_per_sqm) as energy_intensity,
    avg(cop_estimated) as avg_cop,
    case
        when avg_cop >= 3.5 then 'Eficiente'
        when avg_cop >= 2.5 then 'Aceptable'
        when avg_cop < 2.5 then 'Ineficiente'
    end as cop_band
from (${kpi_monthly})
group by rollup (report_month)
