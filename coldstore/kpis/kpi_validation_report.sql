select
    installation_id,
    report_month,
    round(energy_per_sqm, 2) as kwh_per_sqm,
    round(total_energy_kwh, 2) as total_kwh,
    round(compressor_runtime_hours, 1) as runtime_hours,
    alarm_count,
    round(ratio, 3) as efficiency_ratio,
    if(ratio < 0.95, '🟢 Excelente', if(ratio < 1.05, '🟡 Normal', '🔴 Ineficiente')) as performance
from (select *, energy_efficiency_ratio as ratio from (${kpi_monthly}))
