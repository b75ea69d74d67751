select
    installation_id,
    timestamp_utc::date as day,
    sum(power_consumption_kw / 60) as daily_kwh,
    daily_kwh / nullif(any_value(square_meters), 0) as energy_per_sqm
from sensor_measurements join installation_metadata using (installation_id)
group by 1, 2
