with days as (
    select
        installation_id,
        timestamp_utc::date as date,
        max(energy_consumption_kwh) - min(energy_consumption_kwh) as whole,
        count(*) filter (defrost_cycle_active) / 60 as duration,
        avg(power_consumption_kw) filter (defrost_cycle_active) * duration as part,
        part / nullif(whole, 0) * 100 as pct
    from sensor_measurements
    group by 1, 2
)
select
    installation_id,
    date,
    round(whole, 2) as total_energy_kwh,
    round(part, 2) as defrost_energy_kwh,
    round(pct, 2) as defrost_energy_pct,
    round(duration, 2) as defrost_hours,
    case
        when pct > 15 then '🔴 Alto impacto energético (>15%)'
        when pct > 10 then '🟡 Impacto moderado (10-15%)'
        else '🟢 Impacto bajo (<10%)'
    end as energy_impact_assessment
from days
