with bronze as (from sensor_measurements),
added as (
    from sensor_measurements_staging anti join bronze using (measurement_id)
    where timestamp_utc between '2024-01-01' and '2024-04-01'
        and temp_cabinet between -40 and 10
        and power_consumption_kw >= 0
        and data_quality in ('good', 'suspect')
    qualify row_number() over (
        partition by measurement_id order by ingestion_timestamp nulls last
    ) = 1
),
gained as (
    select installation_id, date_trunc('month', timestamp_utc)::date as report_month, count(*) as n
    from added
    group by all
),
kpis as (
    with sensor_measurements as (from bronze union all from added)
    from (${kpi_monthly})
)
select
    installation_id, report_month, total_energy_kwh, energy_per_sqm, avg_power_kw,
    compressor_runtime_hours, cop_estimated, energy_efficiency_ratio, alarm_count,
    coalesce(n, 0) as new_readings
from kpis left join gained using (installation_id, report_month)
