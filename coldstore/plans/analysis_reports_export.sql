select 'efficiency_ranking' as report, count(*) as row_count from (${efficiency_ranking})
union all select 'improvement_opportunities', count(*) from (${improvement_opportunities})
union all select 'hourly_patterns', count(*) from (${hourly_patterns})
union all select 'defrost_events_daily', count(*) from (${defrost_events_daily})
union all select 'zscore_anomalies', count(*) from (${zscore_anomalies})
union all select 'temp_compliance', count(*) from (${temp_compliance})
union all select 'hourly_temp_trend', count(*) from (${hourly_temp_trend})
union all select 'compliance_summary', count(*) from (${compliance_summary})
union all select 'defrost_efficiency', count(*) from (${defrost_efficiency})
union all select 'defrost_energy_impact', count(*) from (${defrost_energy_impact})
union all select 'defrost_summary', count(*) from (${defrost_summary})
