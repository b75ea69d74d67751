with placed as (
    select
        *,
        energy_per_sqm as e,
        avg(e) over peers as mean,
        min(e) over peers as best,
        stddev_samp(e) over peers as sigma,
        rank() over (partition by report_month order by e nulls first) as place
    from (${kpi_monthly})
    window peers as (partition by report_month)
)
select
    installation_id,
    report_month as month,
    energy_per_sqm, total_energy_kwh, compressor_runtime_hours, cop_estimated, alarm_count,
    city,
    cabinet_type,
    square_meters as floor_area_sqm,
    place as efficiency_rank,
    round(mean, 2) as market_avg_energy_per_sqm,
    round(best, 2) as best_performer_energy_per_sqm,
    round((e - mean) / nullif(mean, 0) * 100, 1) as variance_from_avg_pct,
    round((e - best) * square_meters, 2) as potential_savings_kwh,
    round((e - best) * square_meters * 0.15, 2) as potential_savings_usd,
    case
        when place = 1 then '🏆 Líder'
        when e <= mean then '✅ Sobre el promedio'
        when e <= mean + sigma then '⚠️ Bajo el promedio'
        else '🔴 Requiere atención'
    end as performance_status,
    round((e - mean) / nullif(sigma, 0), 2) as z_score
from placed left join installation_metadata using (installation_id)
