select
    installation_id,
    timestamp_utc::date as day,
    count(*) as readings,
    sum(power_consumption_kw / 60) as energy_kwh,
    count(*) filter (compressor_status) / 60 as hours_on,
    count(*) filter (not compressor_status) / 60 as hours_off,
    count(*) filter (defrost_cycle_active) / 60 as defrost_hours
from sensor_measurements
where day between '2024-01-15' and '2024-03-15'
group by all
