with checked as (
    select distinct
        *,
        case
            when len(registers) is distinct from 20 then 'bad_length'
            when len([word for word in registers if word between 0 and 65535]) < 20 then 'bad_word'
            else 'ok'
        end as status
    from meter_frames
),
numbers as (
    select
        *,
        if(status = 'ok', [
            ((registers[i]::bigint + 32768) % 65536 - 32768) * 65536 + registers[i + 1]
            for i in range(1, 20, 2)
        ], null) as n
    from checked
)
select
    frame_id, installation_id, polled_at, status,
    n[1] / 10 as voltage,
    n[2] / 1000 as current_phase_a,
    n[3] / 1000 as current_phase_b,
    n[4] / 1000 as current_phase_c,
    n[5] / 1000 as power_consumption_kw,
    n[6] / 100 as power_factor,
    n[7] / 1000 as energy_consumption_kwh,
    n[8] / 100 as frequency_hz,
    n[9] / 1000 as reactive_power_kvar,
    n[10] / 1000 as apparent_power_kva
from numbers
