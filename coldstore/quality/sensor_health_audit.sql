with minutes as (
    select
        installation_id,
        sensor,
        date_trunc('minute', timestamp_utc) as minute,
        count(x) > 0 as valued,
        if(min(x) = max(x), min(x), null) as flat
    from sensor_measurements unpivot include nulls (x for sensor in (
        temp_evaporator, temp_suction, temp_discharge, temp_ambient, temp_cabinet,
        pressure_suction, pressure_discharge, power_consumption_kw, energy_consumption_kwh,
        current_phase_a, current_phase_b, current_phase_c, voltage, power_factor
    ))
    group by all
),
islands as (
    select
        *,
        minute - to_minutes(
            row_number() over (partition by installation_id, sensor, flat order by minute)
        ) as island
    from minutes
    where flat is not null
),
longest as (
    select installation_id, sensor, count(*) as n, min(minute) as run_started_at, flat as run_value
    from islands
    group by installation_id, sensor, flat, island
    qualify row_number() over (
        partition by installation_id, sensor order by n desc, run_started_at
    ) = 1
),
counts as (
    select
        installation_id,
        sensor,
        count(*) filter (valued) as valued_minutes,
        count(*) filter (not valued) as blank_minutes
    from minutes
    group by all
)
select
    counts.*,
    coalesce(n, 0) as longest_run_min,
    run_started_at,
    run_value,
    case when valued_minutes = 0 then 'dead' when n >= 30 then 'stuck' else 'ok' end as status
from counts left join longest using (installation_id, sensor)
