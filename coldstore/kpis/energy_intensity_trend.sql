with placed as (
    select
        installation_id,
        report_month,
        energy_per_sqm,
        rank() over (partition by report_month order by energy_per_sqm) as month_rank
    from (${kpi_monthly})
    where energy_per_sqm is not null
)
select
    this.*,
    before.energy_per_sqm as previous_energy_per_sqm,
    100 * (this.energy_per_sqm - before.energy_per_sqm) / nullif(before.energy_per_sqm, 0)
        as change_pct,
    before.month_rank - this.month_rank as places_gained
from placed as this
left join placed as before
    on before.installation_id = this.installation_id
    and before.report_month + interval 1 month = this.report_month
