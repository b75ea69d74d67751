select
    grouping(city) = 0 as by_city,
    grouping(cabinet_type) = 0 as by_type,
    grouping(report_month) = 0 as by_month,
    city,
    cabinet_type,
    report_month,
    count(distinct installation_id) as stores,
    sum(total_energy_kwh) as total_energy_kwh,
    sum(total_energy_kwh) * 0.15 as estimated_cost_usd,
    avg(energy_per_sqm) as energy_intensity,
    sum(alarm_count)::bigint as alarm_count
from (${kpi_monthly}) join installation_metadata using (installation_id)
group by cube (city, cabinet_type, report_month)
having count(*) > 0
