with totals as (
    select
        installation_id,
        date_trunc('month', timestamp_utc)::date as report_month,
        any_value(square_meters) as area,
        count(*) as n,
        count(*) filter (compressor_status) as n_running,
        count(*) filter (defrost_cycle_active) as n_defrosting,
        count(*) filter (abs(temp_cabinet - target_operation_temp) > 2) as n_out,
        count(*) filter (data_quality = 'good') as n_good,
        count(*) filter (alarm_high_temp or alarm_low_pressure or alarm_high_pressure) as n_alarm,
        max(energy_consumption_kwh) - min(energy_consumption_kwh) as kwh,
        avg(power_consumption_kw) as mean_kw,
        max(power_consumption_kw) as high_kw,
        min(power_consumption_kw) as low_kw,
        avg(temp_cabinet) as mean_temp
    from sensor_measurements join installation_metadata using (installation_id)
    where is_active
    group by all
)
select
    sha256(installation_id || '|' || report_month) as kpi_id,
    installation_id,
    report_month,
    kwh / nullif(area, 0) as energy_per_sqm,
    kwh as total_energy_kwh,
    mean_kw as avg_power_kw,
    high_kw as peak_power_kw,
    low_kw as min_power_kw,
    n_running / 60 as compressor_runtime_hours,
    (n_running + 60) // 120 as compressor_cycles,
    (n_defrosting + 10) // 20 as defrost_cycles_count,
    mean_temp as avg_temp_cabinet,
    n_out / 60 as temp_deviation_hours,
    if(mean_kw > 0, (20 - mean_temp) / mean_kw, null) as cop_estimated,
    energy_per_sqm / nullif(avg(energy_per_sqm) over (partition by report_month), 0)
        as energy_efficiency_ratio,
    100 * n_good / n as data_completeness_pct,
    n_alarm as alarm_count
from totals
