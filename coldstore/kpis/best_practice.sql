select cabinet_type, min(energy_per_sqm) as best_energy_per_sqm
from (${kpi_monthly}) join installation_metadata using (installation_id)
group by all
