select
    measurement_id, installation_id, timestamp_utc, temp_cabinet, power_consumption_kw,
    data_quality, ingestion_timestamp
from (
    select * from sensor_measurements
    union all
    select * from sensor_measurements_staging anti join sensor_measurements using (measurement_id)
    qualify row_number() over (
        partition by measurement_id order by ingestion_timestamp nulls last
    ) = 1
)
