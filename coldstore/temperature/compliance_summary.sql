with stores as (
    select count(*) as n, count(*) filter (abs(temp_cabinet - target_operation_temp) > 2) as n_out
    from sensor_measurements join installation_metadata using (installation_id)
    where is_active
    group by installation_id
)
select
    unnest([
        'Total instalaciones analizadas',
        'Instalaciones con compliance <5%',
        'Instalaciones que requieren atención (>10%)',
        'Promedio de horas fuera de rango (mensual)'
    ]) as metric,
    unnest([
        count(*)::varchar,
        (count(*) filter (100 * n_out < 5 * n))::varchar,
        (count(*) filter (100 * n_out > 10 * n))::varchar,
        format('{:.1f}', ((sum(n_out) + 3 * count(*)) // nullif(6 * count(*), 0)) / 10)
    ]) as value
from stores
