select
    installation_id,
    report_month,
    energy_per_sqm,
    cop_estimated,
    if(
        report_month = date '2024-02-01',
        cop_estimated / nullif(avg(cop_estimated) over (partition by report_month), 0),
        energy_efficiency_ratio
    ) as energy_efficiency_ratio,
    report_month = date '2024-02-01' as updated
from (${kpi_monthly})
