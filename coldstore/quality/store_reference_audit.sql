with ids as (
    select
        installation_id,
        translate(
            trim(installation_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) as tidy,
        count(cabinet_type) > 0 as listed,
        bool_or(is_active) as active,
        count(measurement_id) as readings,
        min(timestamp_utc) as first_reading_at,
        max(timestamp_utc) as last_reading_at
    from sensor_measurements full join installation_metadata using (installation_id)
    group by 1
)
select
    installation_id,
    case
        when not listed then 'unknown'
        when active is not true then 'inactive'
        when readings = 0 then 'silent'
        else 'ok'
    end as status,
    readings,
    first_reading_at,
    last_reading_at,
    (
        select min(other.installation_id)
        from ids as other
        where other.listed and not ids.listed and other.tidy = ids.tidy
    ) as likely_id
from ids
