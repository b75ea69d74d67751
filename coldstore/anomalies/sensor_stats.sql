select
    installation_id,
    avg(power_consumption_kw) as avg_power,
    stddev_samp(power_consumption_kw) as stddev_power,
    avg(temp_cabinet) as avg_temp,
    stddev_samp(temp_cabinet) as stddev_temp
from sensor_measurements
group by all
