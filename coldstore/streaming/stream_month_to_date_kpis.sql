with newest as (
    select
        installation_id,
        date_trunc('month', timestamp_utc)::date as report_month,
        max(timestamp_utc) as last_reading_at
    from sensor_measurements
    group by all
)
select
    installation_id, report_month, total_energy_kwh, energy_per_sqm, avg_power_kw, peak_power_kw,
    compressor_runtime_hours, temp_deviation_hours, alarm_count, last_reading_at
from (${kpi_monthly}) join newest using (installation_id, report_month)
