with days as (
    select
        installation_id,
        timestamp_utc::date as date,
        count(*) filter (defrost_cycle_active) as n,
        avg(power_consumption_kw) filter (defrost_cycle_active) as kw_on,
        avg(power_consumption_kw) filter (not defrost_cycle_active) as kw_off,
        avg(temp_cabinet) filter (defrost_cycle_active) as temp_on
    from sensor_measurements
    group by all
)
select
    installation_id, cabinet_type, date,
    n / 20 as defrost_count,
    round(kw_on, 2) as power_during_defrost_kw,
    round(kw_off, 2) as power_normal_kw,
    round(kw_on - kw_off, 2) as power_increase_kw,
    round(temp_on, 2) as temp_during_defrost,
    case
        when defrost_count < 3 then '⚠️ Pocos ciclos - Verificar'
        when defrost_count > 5 then '⚠️ Muchos ciclos - Revisar programación'
        else '✅ Normal (3-5 ciclos/día)'
    end as defrost_evaluation
from days join installation_metadata using (installation_id)
