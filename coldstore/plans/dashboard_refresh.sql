with restated as (${kpi_month_update}),
merged as (
    select * from sensor_measurements
    union all
    select * from sensor_measurements_staging anti join sensor_measurements using (measurement_id)
    qualify row_number() over (
        partition by measurement_id order by ingestion_timestamp nulls last
    ) = 1
),
hourly as (
    with sensor_measurements as (from merged)
    select 'vw_hourly_metrics' as view_name, hour as period_start, * from (${vw_hourly_metrics})
    union all by name
    select 'vw_alarm_analysis' as view_name, hour as period_start, * from (${vw_alarm_analysis})
),
monthly as (
    select
        'vw_kpis_with_metadata' as view_name,
        v.* replace (restated.energy_efficiency_ratio as energy_efficiency_ratio)
    from (${vw_kpis_with_metadata}) as v
    join restated on restated.installation_id = v.installation_id and report_month = v.month
    union all by name
    select 'vw_benchmarking' as view_name, * from (${vw_benchmarking})
)
select
    view_name, installation_id, period_start, city, avg_temp_cabinet, energy_delta_kwh, alarm_count,
    total_alarms, alarm_severity, energy_per_sqm, energy_efficiency_ratio, efficiency_rank
from (from hourly union all by name select *, month::timestamp as period_start from monthly)
where period_start::date between '2024-02-01' and '2024-03-15'
