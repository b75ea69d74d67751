select
    timestamp_utc::date as day,
    count(*) as rows_before,
    if(date '2026-01-31' - day > 730, 0, rows_before) as rows_after,
    rows_after = 0 as expired
from sensor_measurements
group by 1
