with minutes as (
    select
        installation_id,
        date_trunc('minute', timestamp_utc) as minute,
        count(*) filter (defrost_cycle_active) > 0 as defrosting,
        count(*) filter (abs(temp_cabinet - target_operation_temp) <= 2) > 0 as in_range
    from sensor_measurements join installation_metadata using (installation_id)
    where target_operation_temp is not null
    group by all
)
select
    this.installation_id,
    this.minute as last_defrost_at,
    min(later.minute) filter (later.in_range and not later.defrosting) as recovered_at,
    date_diff('minute', last_defrost_at, recovered_at) as recovery_min
from (from minutes where defrosting) as this
left join minutes as later
    on later.installation_id = this.installation_id
    and later.minute > this.minute
    and later.minute <= this.minute + interval 120 minutes
group by 1, 2
having count(*) filter (later.defrosting and later.minute = this.minute + interval 1 minute) = 0
