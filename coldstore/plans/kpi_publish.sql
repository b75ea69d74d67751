select installation_id, report_month as report_date, energy_per_sqm as kpi_energy_per_sqm_monthly
from (${kpi_monthly})
where energy_per_sqm is not null
