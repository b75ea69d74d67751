with scored as (
    select
        installation_id,
        timestamp_utc,
        power_consumption_kw as p,
        temp_cabinet as t,
        (p - avg(p) over store) / nullif(stddev_samp(p) over store, 0) as p_z,
        (t - avg(t) over store) / nullif(stddev_samp(t) over store, 0) as t_z
    from sensor_measurements
    window store as (partition by installation_id)
)
select
    installation_id,
    timestamp_utc,
    round(p, 2) as power_kw,
    round(t, 2) as temp,
    round(p_z, 2) as power_zscore,
    round(t_z, 2) as temp_zscore,
    if(abs(p_z) > 3, '⚠️ Anomalía de potencia', '⚠️ Anomalía de temperatura') as anomaly_type
from scored
where abs(p_z) > 3 or abs(t_z) > 3
