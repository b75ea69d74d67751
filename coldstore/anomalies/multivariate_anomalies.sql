-- Each sensor is freed of what the earlier ones explain; the squared z-scores then simply add up.
with usable as (
    select distinct
        measurement_id, installation_id, timestamp_utc,
        temp_cabinet as a, pressure_suction as b, power_consumption_kw as c
    from sensor_measurements
    where data_quality = 'good' and a + b + c is not null
),
without_a as (
    select
        *,
        b - a * covar_samp(a, b) over store / nullif(var_samp(a) over store, 0) as b1,
        c - a * covar_samp(a, c) over store / nullif(var_samp(a) over store, 0) as c1
    from usable
    window store as (partition by installation_id)
),
without_b as (
    select *, c1 - b1 * covar_samp(b1, c1) over store / nullif(var_samp(b1) over store, 0) as c2
    from without_a
    window store as (partition by installation_id)
)
select
    measurement_id,
    installation_id,
    timestamp_utc,
    (a - avg(a) over store) ** 2 / nullif(var_samp(a) over store, 0)
    + (b1 - avg(b1) over store) ** 2 / nullif(var_samp(b1) over store, 0)
    + (c2 - avg(c2) over store) ** 2 / nullif(var_samp(c2) over store, 0) as distance_sq
from without_b
window store as (partition by installation_id)
qualify distance_sq > 14.16
    and count(*) over store >= 30
    and var_samp(b1) over store / nullif(var_samp(b) over store, 0)
        * var_samp(c2) over store / nullif(var_samp(c) over store, 0) >= 1e-6
