select
    installation_id,
    timestamp_utc::date as day,
    count(*) as total_rows,
    count(*) - count(distinct measurement_id) as exact_copies,
    count(distinct date_trunc('minute', timestamp_utc)) as covered_minutes,
    100 * covered_minutes / 1440 as coverage_pct,
    count(*) filter (data_quality = 'good') as good_rows,
    count(*) filter (data_quality = 'suspect') as suspect_rows,
    count(*) filter (data_quality = 'bad') as bad_rows,
    total_rows - good_rows - suspect_rows - bad_rows as unmarked_rows,
    count(*) filter (gateway_connection_status in ('offline', 'intermittent')) as disconnected_rows,
    total_rows - count(
        temp_evaporator + temp_suction + temp_discharge + temp_ambient + temp_cabinet
        + pressure_suction + pressure_discharge + power_consumption_kw + energy_consumption_kwh
        + current_phase_a + current_phase_b + current_phase_c + voltage + power_factor
    ) as incomplete_rows,
    count(*) filter (ingestion_timestamp::date > timestamp_utc::date) as late_rows
from sensor_measurements
group by 1, 2
