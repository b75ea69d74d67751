select
    installation_id,
    report_month as month,
    total_energy_kwh, energy_per_sqm, avg_power_kw, peak_power_kw, compressor_runtime_hours,
    compressor_cycles, defrost_cycles_count, alarm_count, temp_deviation_hours, cop_estimated,
    energy_efficiency_ratio,
    city,
    'Argentina' as country,
    city || ', Argentina' as location_full,
    cabinet_type,
    square_meters as floor_area_sqm,
    target_operation_temp,
    controller_model as refrigerant_type,
    controller_model as compressor_model,
    installation_date,
    round(e, 2) as energy_intensity,
    if(e < 30, 'Excelente', if(e < 40, 'Bueno', if(e < 50, 'Regular', 'Mejorable')))
        as efficiency_category,
    round(total_energy_kwh * 0.15, 2) as estimated_cost_usd
from (select *, energy_per_sqm as e from (${kpi_monthly}))
left join installation_metadata using (installation_id)
