with mark as (select max(last_processed) as reached from etl_watermark)
select
    measurement_id, installation_id, timestamp_utc, temp_cabinet, power_consumption_kw,
    data_quality, ingestion_timestamp,
    max(ingestion_timestamp) over () as new_watermark
from sensor_measurements join mark on reached < ingestion_timestamp
where timestamp_utc >= timestamp '2024-03-25'
