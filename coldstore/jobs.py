"""Registry of jobs that can be run by name.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Any further
arguments are optional.
"""

from coldstore.anomalies.clipping import clipped_sensor_baselines
from coldstore.anomalies.multivariate import multivariate_anomalies
from coldstore.anomalies.pressures import pressure_anomalies
from coldstore.anomalies.zscores import first_anomalies, sensor_stats, zscore_anomalies
from coldstore.defrost.cycles import defrost_cycles_measured, defrost_recovery
from coldstore.defrost.reports import (
    defrost_efficiency,
    defrost_energy_impact,
    defrost_events_daily,
    defrost_summary,
)
from coldstore.energy.consumption import (
    daily_energy_per_sqm,
    meter_reconciliation,
    running_energy,
)
from coldstore.energy.cop import measured_cop
from coldstore.energy.hourly import hourly_patterns, vw_hourly_metrics
from coldstore.energy.supply import phase_imbalance
from coldstore.gateways.buffers import gateway_buffer_split
from coldstore.gateways.csv_exports import gateway_csv_import
from coldstore.gateways.meter_frames import meter_frame_decode
from coldstore.gateways.staging import gateway_staging_load
from coldstore.kpis.benchmarking import (
    best_practice,
    efficiency_ranking,
    energy_intensity_trend,
    improvement_opportunities,
    vw_benchmarking,
)
from coldstore.kpis.dashboards import (
    dashboard_kpi_cards,
    dashboard_slicer_totals,
    vw_kpis_with_metadata,
)
from coldstore.kpis.drill_through import store_drill_through
from coldstore.kpis.monthly import kpi_baseline, kpi_monthly, kpi_validation_report
from coldstore.kpis.scorecard import kpi_target_scorecard
from coldstore.maintenance.alarms import (
    alarm_episodes,
    alarm_flag_audit,
    alarm_shift_patterns,
    vw_alarm_analysis,
)
from coldstore.maintenance.compressors import compressor_starts
from coldstore.maintenance.failures import equipment_reliability, failure_lead_up
from coldstore.maintenance.leaks import refrigerant_leak_watch
from coldstore.models.ambient import ambient_normalized_power
from coldstore.models.diagnosis import fault_diagnosis
from coldstore.models.failure_risk import failure_prediction
from coldstore.models.modes import operating_mode_clusters
from coldstore.models.power_forecast import hourly_power_forecast
from coldstore.plans.deployment import (
    bronze_table_build,
    newest_partitions,
    schema_report,
    warehouse_deploy,
)
from coldstore.plans.exports import (
    analysis_reports_export,
    kpi_publish,
    period_report_export,
)
from coldstore.plans.gold import kpi_month_update, kpi_scheduled_refresh
from coldstore.plans.incremental import incremental_load
from coldstore.plans.retention import retention_expiry
from coldstore.plans.serving import dashboard_refresh, kpi_history_reports
from coldstore.plans.silver import minute_grain_compaction, silver_promotion
from coldstore.plans.staging import staging_merge
from coldstore.plans.store_master import installation_upsert
from coldstore.plans.uploads import sensor_append_load
from coldstore.quality.estimates import (
    approx_feed_volumes,
    approx_ingestion_lag,
    approx_sensor_percentiles,
)
from coldstore.quality.feed import daily_data_quality, dataset_profile, reporting_gaps
from coldstore.quality.sensors import sensor_health_audit
from coldstore.quality.stores import cabinet_type_summary, store_reference_audit
from coldstore.streaming.alerts import stream_critical_alerts
from coldstore.streaming.benchmark_board import stream_benchmark_board
from coldstore.streaming.hourly import hourly_metrics_compaction, stream_hourly_metrics
from coldstore.streaming.ingest import stream_ingest
from coldstore.streaming.month_to_date import stream_month_to_date_kpis
from coldstore.streaming.pairing import stream_controller_meter_join
from coldstore.streaming.sessions import stream_connection_sessions
from coldstore.streaming.status_board import stream_store_status
from coldstore.streaming.temp_watch import stream_temp_watch
from coldstore.temperature.compliance import (
    compliance_summary,
    hourly_temp_trend,
    temp_compliance,
)
from coldstore.temperature.doors import door_open_impact
from coldstore.temperature.series import (
    rolling_temp_spikes,
    temp_excursions,
    temp_gap_fill,
)

JOBS = {
    job.__name__: job
    for job in (
        warehouse_deploy,
        bronze_table_build,
        newest_partitions,
        schema_report,
        analysis_reports_export,
        period_report_export,
        kpi_publish,
        kpi_history_reports,
        dashboard_refresh,
        kpi_scheduled_refresh,
        kpi_month_update,
        incremental_load,
        retention_expiry,
        silver_promotion,
        minute_grain_compaction,
        staging_merge,
        installation_upsert,
        sensor_append_load,
        gateway_buffer_split,
        gateway_csv_import,
        meter_frame_decode,
        gateway_staging_load,
        efficiency_ranking,
        best_practice,
        improvement_opportunities,
        vw_benchmarking,
        energy_intensity_trend,
        vw_kpis_with_metadata,
        dashboard_kpi_cards,
        dashboard_slicer_totals,
        store_drill_through,
        kpi_monthly,
        kpi_baseline,
        kpi_validation_report,
        kpi_target_scorecard,
        daily_energy_per_sqm,
        running_energy,
        meter_reconciliation,
        measured_cop,
        vw_hourly_metrics,
        hourly_patterns,
        phase_imbalance,
        temp_compliance,
        hourly_temp_trend,
        compliance_summary,
        door_open_impact,
        temp_excursions,
        rolling_temp_spikes,
        temp_gap_fill,
        defrost_cycles_measured,
        defrost_recovery,
        defrost_events_daily,
        defrost_efficiency,
        defrost_energy_impact,
        defrost_summary,
        vw_alarm_analysis,
        alarm_episodes,
        alarm_shift_patterns,
        alarm_flag_audit,
        compressor_starts,
        failure_lead_up,
        equipment_reliability,
        refrigerant_leak_watch,
        clipped_sensor_baselines,
        multivariate_anomalies,
        pressure_anomalies,
        sensor_stats,
        zscore_anomalies,
        first_anomalies,
        approx_sensor_percentiles,
        approx_ingestion_lag,
        approx_feed_volumes,
        dataset_profile,
        daily_data_quality,
        reporting_gaps,
        sensor_health_audit,
        cabinet_type_summary,
        store_reference_audit,
        stream_critical_alerts,
        stream_benchmark_board,
        stream_hourly_metrics,
        hourly_metrics_compaction,
        stream_ingest,
        stream_month_to_date_kpis,
        stream_controller_meter_join,
        stream_connection_sessions,
        stream_store_status,
        stream_temp_watch,
        ambient_normalized_power,
        fault_diagnosis,
        failure_prediction,
        operating_mode_clusters,
        hourly_power_forecast,
    )
}
