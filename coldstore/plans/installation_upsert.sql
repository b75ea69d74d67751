with forms as (
    select * exclude (entry_id, entered_at), entered_at as updated_at
    from installation_entries
    where installation_id is not null and cabinet_type is not null and square_meters is not null
    qualify row_number() over (
        partition by installation_id order by entered_at desc, entry_id desc
    ) = 1
),
layers as (
    select 2 as layer, * from forms
    union all by name
    select 1 as layer, * from installation_metadata
    union all by name
    select
        1 as layer,
        installation_id,
        'Argentina' as country,
        'SIMATIC IOT2040' as gateway_model,
        'EWCM9100' as controller_model,
        'CVM-MINI' as energy_meter_model,
        true as is_active,
        updated_at as created_at
    from forms anti join installation_metadata using (installation_id)
),
-- arg_max passes over nulls, so a blank field lets the layer below show through.
merged as (
    select installation_id, arg_max(columns(* exclude (installation_id, layer)), layer)
    from layers
    group by installation_id
)
select * exclude (updated_at), updated_at from merged
