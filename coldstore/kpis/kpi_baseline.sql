select report_month, avg(energy_per_sqm) as baseline_energy_per_sqm
from (${kpi_monthly})
group by all
