with pairs as (
    select
        installation_id,
        unnest(['high_temp', 'low_pressure', 'high_pressure']) as alarm_type,
        unnest([alarm_high_temp, alarm_low_pressure, alarm_high_pressure]) as flag,
        unnest([
            abs(temp_cabinet - target_operation_temp) > 5,
            pressure_suction < 1.5,
            pressure_suction > 4.5
        ]) as due
    from sensor_measurements left join installation_metadata using (installation_id)
)
select
    installation_id,
    alarm_type,
    count(*) filter (due and flag) as confirmed,
    count(*) filter (due and not flag) as missed,
    count(*) filter (flag and not due) as spurious,
    count(*) filter (not due and not flag) as quiet,
    count(*) filter (due is null or flag is null) as undecided
from pairs
group by all
