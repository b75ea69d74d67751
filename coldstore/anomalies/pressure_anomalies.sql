with pressures as (
    select distinct
        measurement_id,
        unnest(['pressure_suction', 'pressure_discharge']) as measure,
        installation_id,
        timestamp_utc,
        unnest([pressure_suction, pressure_discharge]) as pressure_bar
    from sensor_measurements
    where compressor_status
),
centred as (
    select *, median(pressure_bar) over (partition by installation_id, measure) as median_bar
    from pressures
)
select
    *,
    (pressure_bar - median_bar)
        / nullif(1.4826 * median(abs(pressure_bar - median_bar)) over series, 0) as robust_z
from centred
window series as (partition by installation_id, measure)
qualify abs(robust_z) > 3
