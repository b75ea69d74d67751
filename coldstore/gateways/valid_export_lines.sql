with fields as (
    select line_id, string_split(line_text, ',') as f
    from (select line_text, max(line_id) as line_id from gateway_export_lines group by line_text)
)
select
    line_id,
    f[1] as installation_id,
    try_cast(f[2] as timestamp) as timestamp_utc,
    try_cast(f[3] as double) as energy_consumption_kwh,
    try_cast(f[4] as double) as power_consumption_kw,
    try_cast(f[5] as double) as power_factor,
    nullif(f[6], '') = '1' as ventilator_state,
    nullif(f[7], '') = '1' as condenser_state,
    nullif(f[8], '') = '1' as defrost_cycle_active,
    try_cast(f[9] as double) as temp_cabinet,
    nullif(f[10], '') = '1' as compressor_status
from fields
where len(f) = 10
    and f[1] not in ('', 'installation_id')
    and strftime(timestamp_utc, '%Y-%m-%d %H:%M:%S') = f[2]
    and list_bool_and(
        [regexp_full_match(x, '(-?[0-9]+([.][0-9]+)?)?') for x in [f[3], f[4], f[5], f[9]]]
    )
    and list_bool_and([x in ('', '0', '1') for x in [f[6], f[7], f[8], f[10]]])
