with stores as (
    select
        count(*) filter (defrost_cycle_active) as n,
        (n / 60) / nullif(count(*) filter (compressor_status) / 60, 0) as ratio
    from sensor_measurements
    group by installation_id
)
select
    unnest([
        'Total instalaciones analizadas',
        'Instalaciones con eficiencia excelente (<0.1)',
        'Instalaciones ineficientes (>0.2)',
        'Promedio de ciclos de defrost por semana'
    ]) as metric,
    unnest([
        count(*)::varchar,
        (count(*) filter (ratio < 0.1))::varchar,
        (count(*) filter (ratio > 0.2))::varchar,
        format('{:.1f}', ((sum(n) + count(*)) // nullif(2 * count(*), 0)) / 10)
    ]) as value
from stores
