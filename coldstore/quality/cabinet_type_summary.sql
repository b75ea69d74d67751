select
    cabinet_type,
    count(*) as num_installations,
    avg(square_meters) as avg_square_meters,
    avg(target_operation_temp) as avg_target_temp
from installation_metadata
where is_active
group by all
