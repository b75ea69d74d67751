select 'installation_metadata' as object_name, count(*) as row_count from installation_metadata
union all select 'sensor_measurements', count(*) from sensor_measurements
union all select 'sensor_measurements_staging', 0
union all select 'kpi_energy_monthly', count(*) from (${kpi_monthly})
union all select 'vw_hourly_metrics', count(*) from (${vw_hourly_metrics})
union all select 'vw_kpis_with_metadata', count(*) from (${vw_kpis_with_metadata})
union all select 'vw_benchmarking', count(*) from (${vw_benchmarking})
union all select 'vw_alarm_analysis', count(*) from (${vw_alarm_analysis})
