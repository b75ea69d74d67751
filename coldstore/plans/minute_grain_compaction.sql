select
    installation_id,
    date_trunc('minute', timestamp_utc) as minute,
    measurement_id, timestamp_utc, temp_cabinet, power_consumption_kw, data_quality,
    count(*) over (partition by installation_id, minute) as rows_merged
from sensor_measurements
qualify row_number() over (
    partition by installation_id, minute
    order by
        case data_quality when 'good' then 1 when 'suspect' then 2 else 3 end,
        ingestion_timestamp nulls last,
        measurement_id
) = 1
