with totals as (
    select
        installation_id,
        date_trunc('month', timestamp_utc)::date as report_month,
        any_value(cabinet_type) as kind,
        count(*) as n,
        count(temp_cabinet - target_operation_temp) as n_judged,
        count(*) filter (abs(temp_cabinet - target_operation_temp) > 2) as n_out,
        count(*) filter (defrost_cycle_active) as n_defrosting,
        count(*) filter (compressor_status) as n_running
    from sensor_measurements join installation_metadata using (installation_id)
    group by all
),
scored as (
    select
        installation_id,
        report_month,
        energy_per_sqm < case kind when 'fruit' then 30 when 'frozen' then 40 end as energy_ok,
        if(n_judged > 0, 100 * (n - n_out) > 95 * n, null) as temp_ok,
        10 * n_defrosting < nullif(n_running, 0) as defrost_ok,
        100 * n_running between 90 * n and 95 * n as uptime_ok,
        cop_estimated > 2.5 as cop_ok
    from (${kpi_monthly}) join totals using (installation_id, report_month)
)
select
    *,
    len([ok for ok in [energy_ok, temp_ok, defrost_ok, uptime_ok, cop_ok] if ok]) as targets_met
from scored
