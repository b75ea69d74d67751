with measured as (
    select
        *,
        (current_phase_a + current_phase_b + current_phase_c) / 3 as mean,
        greatest(
            abs(current_phase_a - mean), abs(current_phase_b - mean), abs(current_phase_c - mean)
        ) as widest
    from sensor_measurements
)
select
    installation_id,
    timestamp_utc::date as day,
    count(*) as readings,
    avg(100 * widest / mean) as avg_imbalance_pct,
    max(100 * widest / mean) as max_imbalance_pct,
    avg(mean) as avg_current_a,
    avg(greatest(power_consumption_kw, 0) * 1000 / (sqrt(3) * voltage * power_factor) / 3)
        filter (power_consumption_kw is not null and voltage > 0 and power_factor > 0)
        as expected_current_a
from measured
where mean > 0
group by all
