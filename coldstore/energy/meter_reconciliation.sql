with minutes as (
    select
        installation_id,
        date_trunc('minute', timestamp_utc) as minute,
        max(energy_consumption_kwh) as meter,
        avg(power_consumption_kw) as kw
    from sensor_measurements
    group by all
),
steps as (
    select
        *,
        meter - lag(meter ignore nulls) over (partition by installation_id order by minute) as step
    from minutes
)
select
    installation_id,
    minute::date as day,
    sum(if(step < 0, meter, step)) as meter_steps_kwh,
    count(*) filter (step < 0) as restarts,
    max(meter) - min(meter) as meter_range_kwh,
    sum(kw) / 60 as power_kwh
from steps
group by all
