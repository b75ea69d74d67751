"""A small test dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the corrupt lines and payloads. Values use coarse increments so
that they hit thresholds exactly, and every nullable column contains some nulls.
"""

import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from random import Random

from coldstore.sources.definitions import TableDefinition
from coldstore.sources.feeds import CONTROLLER_RECORD, FAILURES, STORE_ENTRIES, UPLOADS
from coldstore.sources.tables import READINGS
from tests.tables import parse_timestamp, store

SPECIAL_CHARS_ID = ' Ñandú, "7"\\\r\n#'

STORES = [
    store(
        "HUB",
        cabinet_type="frozen",
        target_operation_temp=-18.0,
        city="Río ",
        notes="a\nb",
    ),
    store("A", city="Río", controller_model="K1", installation_date=date(2022, 5, 1)),
    store("a", city="", controller_model="K1", cabinet_type="meat", square_meters=40.0),
    store("STUCK", cabinet_type="Fruit ", controller_model=""),
    store("NO_TARGET", target_operation_temp=None, city="Río"),
    store("NO_AREA", square_meters=0.0),
    store("CLOSED", is_active=False, controller_model="K2"),
    store("UNSURE", is_active=None),
    store("SILENT", controller_model="K3"),
    store(SPECIAL_CHARS_ID, city=SPECIAL_CHARS_ID),
    store(""),
]

# (store ID, start time, duration in minutes). The periods cross day and month boundaries, the run
# time, the Unix epoch and the North American daylight saving time gap.
READING_PERIODS = [
    ("HUB", "2024-01-31 21:00", 330),
    ("HUB", "2024-03-10 01:10", 200),
    ("HUB", "2024-03-31 22:30", 100),
    ("A", "1969-12-31 23:40", 40),
    ("A", "2023-12-31 23:50", 30),
    ("A", "2024-01-14 23:30", 70),
    ("A", "2024-02-29 20:00", 480),
    ("A", "2024-03-15 23:30", 60),
    ("A", "2024-03-24 23:00", 120),
    ("A", "2031-01-01 00:00", 3),
    ("a", "2024-01-20 05:30", 150),
    ("a", "2024-03-20 14:30", 150),
    ("STUCK", "2024-02-10 23:30", 1530),
    ("NO_TARGET", "2024-02-03 11:00", 130),
    ("NO_AREA", "2024-02-03 11:00", 130),
    ("CLOSED", "2024-03-26 22:00", 150),
    ("UNSURE", "2024-03-02 06:00", 45),
    (SPECIAL_CHARS_ID, "2024-02-05 17:30", 130),
    ("", "2024-02-06 00:00", 1),
    (" a ", "2024-03-05 12:00", 70),
    ("STRANGER", "2024-03-30 23:45", 40),
]

# Per-minute probabilities of each flag being (set, cleared).
_TRANSITION_PROBABILITIES = {
    "compressor_status": (0.3, 0.08),
    "defrost_cycle_active": (0.02, 0.06),
    "door_open": (0.04, 0.5),
    "alarm_high_temp": (0.03, 0.08),
    "alarm_low_pressure": (0.05, 0.3),
    "alarm_high_pressure": (0.03, 0.4),
}

_CORRUPT_LINES = [
    None,
    "",
    "installation_id,timestamp_utc,energy_consumption_kwh",
    "A,2024-02-30 10:00:00,1,1,1,1,1,1,1,1",
    "A,2024-02-03 24:00:00,1,1,1,1,1,1,1,1",
    "A,2024-02-03 23:59:60,1,1,1,1,1,1,1,1",
    "A,2024-2-3 10:00:00,1,1,1,1,1,1,1,1",
    "A,2024-02-03T10:00:00,1,1,1,1,1,1,1,1",
    ",2024-02-03 10:00:00,1,1,1,1,1,1,1,1",
    "A,2024-02-03 10:00:00,1,1,1,1,1,1,1",
    "A,2024-02-03 10:00:00,1,1,1,1,1,1,1,1,",
    "A,2024-02-03 10:00:00,1,1,1,1,1,1,1,1\n",
    "A,2024-02-03 10:00:00,1,1,1,2,1,1,1,true",
    *(
        f"A,2024-02-03 10:00:00,{number},1,1,1,1,1,1,1"
        for number in ("NaN", "1e3", ".5", "5.", " 5", "+5", "٥")
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    readings = [
        row for period in READING_PERIODS for row in _generate_readings(rng, *period)
    ]
    spike = {**readings[200], "measurement_id": "copied", "temp_cabinet": 85.0}
    polled_readings = readings[:150] + readings[-150:]
    tables = {
        "installation_metadata": list(STORES),
        "installation_entries": list(_entries(rng)),
        "sensor_measurements": _inject_duplicates(rng, readings) + [spike] * 70,
        "sensor_measurements_staging": _inject_duplicates(
            rng, list(_generate_deliveries(rng, readings))
        ),
        "sensor_uploads": _inject_duplicates(
            rng, [_generate_upload(rng, row) for row in readings[:900]]
        ),
        "gateway_messages": _inject_duplicates(
            rng, list(_generate_gateway_messages(rng, polled_readings))
        ),
        "meter_frames": _inject_duplicates(
            rng, list(_generate_meter_frames(rng, polled_readings))
        ),
        "gateway_export_lines": list(_generate_export_lines(rng, polled_readings)),
        "store_reports": _inject_duplicates(rng, list(_generate_store_reports(rng))),
        "equipment_failures": list(_generate_failures(rng, readings)),
        "etl_watermark": [
            {"run_id": 1, "last_processed": parse_timestamp("2024-03-25 00:30")},
            {"run_id": 2, "last_processed": None},
            {"run_id": 3, "last_processed": parse_timestamp("2024-03-01")},
        ],
        "refrigeration_plants": [
            {"installation_id": "HUB", "refrigerant": " unlisted"}
        ],
        "refrigerant_properties": [],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_readings(
    rng: Random, store_id: str, start: str, duration_minutes: int
) -> Iterator[dict]:
    flags = dict.fromkeys(_TRANSITION_PROBABILITIES, store_id == "STUCK")
    target_temp = -18.0 if store_id == "HUB" else 4.0
    temp_offset = 0.0
    pressure_drop = 0.0
    energy_kwh = 500.0
    for minute in range(duration_minutes):
        if store_id == "STUCK":
            constant_values = {
                "temp_cabinet": 9.0,
                "power_consumption_kw": 2.5,
                "pressure_suction": 2.5,
            }
            yield {
                **_ids(rng, store_id, parse_timestamp(start, minute)),
                **flags,
                **constant_values,
            }
            continue
        for flag, (set_prob, clear_prob) in _TRANSITION_PROBABILITIES.items():
            flags[flag] ^= rng.random() < (clear_prob if flags[flag] else set_prob)
        if rng.random() < 0.06:
            temp_offset = rng.choice([0, 0, 0, 2, -2, 3, -4, 5, 7])
            pressure_drop = rng.choice([0, 0, 1])
        energy_kwh = (
            0.0 if rng.random() < 0.005 else energy_kwh + rng.choice([0, 0.125, 0.25])
        )
        for _ in range(
            rng.choice([0, 1, 2, 3, 4] if store_id == "HUB" else [0] + [1] * 15 + [2])
        ):
            timestamp = parse_timestamp(start, minute) + timedelta(
                seconds=rng.choice([0, 0, 0, 17, 59.999999])
            )
            row = {
                **_ids(rng, store_id, timestamp),
                **flags,
                **_generate_sensor_values(
                    rng, target_temp + temp_offset, 2.5 - pressure_drop
                ),
                "energy_consumption_kwh": energy_kwh,
            }
            yield _inject_nulls(rng, row, READINGS, 0.04)


def _ids(rng: Random, store_id: str, timestamp: datetime) -> dict:
    return {
        "measurement_id": f"{rng.getrandbits(64):x}",
        "installation_id": store_id,
        "timestamp_utc": timestamp,
        "ingestion_timestamp": timestamp
        + timedelta(seconds=rng.choice([-5, 2.5, 60, 604800, 9e5])),
        "data_quality": rng.choice(
            ["good"] * 12 + ["suspect", "bad", "GOOD", "good ", ""]
        ),
        "gateway_connection_status": rng.choice(
            ["online"] * 4 + ["offline", "intermittent"]
        ),
        "source_system": rng.choice(["gateway", "backfill"]),
    }


def _generate_sensor_values(
    rng: Random, cabinet_temp: float, suction_pressure: float
) -> dict:
    def sample_value(baseline: float, step: float, *outliers: float) -> float:
        if outliers and rng.random() < 0.03:
            return rng.choice(outliers)
        return baseline + step * rng.randint(-2, 2)

    return {
        "temp_evaporator": sample_value(cabinet_temp - 6, 0.25),
        "temp_suction": sample_value(cabinet_temp + 2, 0.25),
        "temp_discharge": sample_value(74, 1),
        "temp_ambient": sample_value(22, 2),
        "temp_cabinet": sample_value(cabinet_temp, 0.25, -99.875, -40, 10, 85),
        "pressure_suction": sample_value(suction_pressure, 0.125, 0, 4.5, 10),
        "pressure_discharge": sample_value(13.5, 0.25, 19),
        "power_consumption_kw": sample_value(5, 0.5, -3.5, 0, 12, 20, 60, 300),
        **{f"current_phase_{phase}": sample_value(4, 0.5, 0, -30) for phase in "abc"},
        "voltage": sample_value(220, 2, 0),
        "power_factor": sample_value(0.875, 0.03125, 0, -1),
    }


def _inject_nulls(
    rng: Random, row: dict, table: TableDefinition, null_prob: float
) -> dict:
    required_columns = table.required
    return {
        name: row[name]
        for name in row
        if name in required_columns or rng.random() >= null_prob
    }


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _entries(rng: Random) -> Iterator[dict]:
    for entry_id in range(40):
        entry = store(
            rng.choice(["A", "UNSURE", "CLOSED", "NEW", "NEW ", "NEWER", "NEWEST", ""]),
            entry_id=entry_id,
            entered_at=parse_timestamp("2024-03-01", rng.randrange(3)),
            city=rng.choice(["", " Salta"]),
            country="Chile",
            gateway_model="G2",
            is_active=rng.random() < 0.5,
            square_meters=float(entry_id),
        )
        yield _inject_nulls(rng, entry, STORE_ENTRIES, 0.25)


def _generate_deliveries(rng: Random, readings: list[dict]) -> Iterator[dict]:
    for row in rng.sample(readings, 200):
        measurement_id = row["measurement_id"] + rng.choice(["", "+", "+"])
        ingestion_times = rng.sample(
            [None, parse_timestamp("2024-03-30"), parse_timestamp("2024-03-31")],
            rng.randint(1, 3),
        )
        for ingestion_time in ingestion_times:
            yield {
                **row,
                "measurement_id": measurement_id,
                "ingestion_timestamp": ingestion_time,
                "timestamp_utc": row["timestamp_utc"]
                + timedelta(days=rng.choice([0, 0, 1])),
                "temp_cabinet": rng.choice([3.0, 4.0, 9.0, 85.0]),
                "energy_consumption_kwh": rng.choice([510.0, 900.0]),
            }


def _generate_upload(rng: Random, row: dict) -> dict:
    upload_fields = {
        "measurement_id": "u" + row["measurement_id"],
        "ventilator_state": True,
    }
    return _inject_nulls(
        rng, {**row, **upload_fields, "condenser_state": False}, UPLOADS, 0.05
    )


def _generate_gateway_messages(rng: Random, readings: list[dict]) -> Iterator[dict]:
    for offset in range(0, len(readings), 15):
        rows = readings[offset : offset + 20]
        records = [
            {field.name: row.get(field.name) for field in CONTROLLER_RECORD}
            for row in rows
        ]
        records[3], records[5] = None, {"temp_cabinet": 1.0}
        yield {
            "message_id": offset,
            "installation_id": rows[0]["installation_id"],
            "gateway_id": rng.choice("gggh"),
            "sent_at": rows[-1]["timestamp_utc"],
            "readings": {30: None, 60: []}.get(offset, records),
        }


def _generate_meter_frames(rng: Random, readings: list[dict]) -> Iterator[dict]:
    for frame_id, row in enumerate(readings):
        registers = rng.choices([0, 1, 2200, 32767, 32768, 65535], k=20)
        malformed_registers = [None, [], registers[1:], registers + [0]]
        malformed_registers += [
            [invalid_value, *registers[1:]] for invalid_value in (None, -1, 65536)
        ]
        yield {
            "frame_id": frame_id,
            "installation_id": row["installation_id"],
            "gateway_id": rng.choice("gggh"),
            "polled_at": row["timestamp_utc"].replace(second=rng.randrange(60)),
            "registers": (
                rng.choice(malformed_registers) if rng.random() < 0.15 else registers
            ),
        }


def _generate_export_lines(rng: Random, readings: list[dict]) -> Iterator[dict]:
    lines = [
        f"A,{row['timestamp_utc']:%F %T},-0.50,007,,1,0,,3.25," for row in readings
    ]
    lines += [" a ,2024-03-10 02:30:00,,,,,,,,", " a ,2024-03-10 02:30:00,1,,,,,,,"]
    lines += [" a ,2024-03-10 02:30:00,1.0,,,,,,,", *_CORRUPT_LINES]
    for line_id, line in enumerate(lines):
        yield {
            "line_id": line_id,
            "file_name": rng.choice("xy") + ".csv",
            "line_text": line,
        }


def _generate_store_reports(rng: Random) -> Iterator[dict]:
    for report_id in range(80):
        message = {
            "installation_id": rng.choice(["A", "a", "HUB", "STRANGER"]),
            "report_date": rng.choice(
                ["2023-01-01", "2023-01-31", "2023-02-01", "2023-02-29"]
            ),
            "kpi_energy_per_sqm_monthly": rng.choice(
                [20, 20.0, 31.5, 1e-7, "12", None]
            ),
        }
        payload = json.dumps(message)
        yield {
            "report_id": report_id,
            "published_at": parse_timestamp("2023-03-01", rng.randrange(4)),
            "payload": rng.choice([payload] * 6 + [payload[:-1], payload + "}", None]),
        }


def _generate_failures(rng: Random, readings: list[dict]) -> Iterator[dict]:
    for failure_index, row in enumerate(rng.sample(readings, 40)):
        failed_at = row["timestamp_utc"] + timedelta(
            minutes=rng.choice([0, 1, 60, 120, 500])
        )
        for report_index in range(rng.choice([1, 1, 2])):
            failure = {
                "failure_id": 2 * failure_index + report_index,
                "installation_id": row["installation_id"],
                "failed_at": failed_at,
                "failure_kind": rng.choice(["refrigerant_leak", "compressor_trip"]),
                "repaired_at": failed_at
                + timedelta(minutes=rng.choice([-5, 0, 12.5, 90])),
            }
            yield _inject_nulls(rng, failure, FAILURES, 0.15)
