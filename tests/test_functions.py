"""Tests for column expressions: time arithmetic, minute bitmasks, grades and sanity checks."""

from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from coldstore.functions import clock, grades
from coldstore.functions import minute_masks as masks
from coldstore.functions.validation import failed_sanity_check
from coldstore.sources.tables import READINGS
from tests.tables import parse_timestamp, create_df, make_reading


def test_timestamp_truncation_ignores_session_timezone(spark):
    timestamps = [
        parse_timestamp("2024-03-10 02:30:59.999999"),
        parse_timestamp("2024-11-03 01:30:01"),
        parse_timestamp("1969-12-31 23:59:30"),
    ]
    truncated_df = create_df(
        spark, "timestamp_utc timestamp_ntz", zip(timestamps)
    ).select(
        clock.minute_start(clock.minute_number()),
        clock.hour_start(clock.hour_number()),
        clock.day_of(),
        clock.month_of(),
    )
    for timestamp, (minute, hour, day, month) in zip(
        timestamps, truncated_df.collect()
    ):
        assert minute == timestamp.replace(second=0, microsecond=0)
        assert hour == minute.replace(minute=0)
        assert (day, month) == (timestamp.date(), timestamp.date().replace(day=1))


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="naive"):
        clock.timestamp_literal(datetime.now(UTC))


def test_mask_operations_match_sets_of_minutes(spark):
    rng = Random(3)
    hours = [
        rng.choices("on-", weights, k=60) for weights in [(1, 1, 1), (1, 1, 20)] * 30
    ]
    hours += ["n" * 60, "o" * 60, "-" * 60, "o" + "-" * 58 + "n", "n" * 59 + "o"]

    def build_mask(states, target_state):
        return sum(
            1 << minute for minute, state in enumerate(states) if state == target_state
        )

    old_mask, new_mask = F.col("old"), F.col("new")
    mask_pairs = [
        (build_mask(states, "o"), build_mask(states, "n")) for states in hours
    ]
    result_df = create_df(spark, "old long, new long", mask_pairs).select(
        masks.first_minute(new_mask).alias("first"),
        masks.mask_to_minutes(masks.run_starts(new_mask)).alias("starts"),
        masks.mask_to_minutes(masks.run_ends(new_mask)).alias("ends"),
        masks.mask_to_minutes(masks.after(new_mask, F.lit(41))).alias("later"),
        masks.mask_to_minutes(masks.switches(old_mask, new_mask)).alias("switches"),
    )
    for states, row in zip(hours, result_df.collect()):
        minutes = [minute for minute, state in enumerate(states) if state == "n"]
        assert row.first == min(minutes, default=None)
        assert row.starts == [minute for minute in minutes if minute - 1 not in minutes]
        assert row.ends == [minute for minute in minutes if minute + 1 not in minutes]
        assert row.later == [minute for minute in minutes if minute > 41]
        assert row.switches == [
            m for m in minutes if "".join(states[:m]).rstrip("-").endswith("o")
        ]


@pytest.mark.parametrize(
    ("grade", "limit", "below", "on", "above", "unknown"),
    [
        (grades.performance, 0.95, "Excelente", "Normal", "Normal", "Ineficiente"),
        (
            grades.performance,
            1.05,
            "Normal",
            "Ineficiente",
            "Ineficiente",
            "Ineficiente",
        ),
        (
            grades.performance_category,
            0.9,
            "Excelente",
            "Normal",
            "Normal",
            "Ineficiente",
        ),
        (
            grades.performance_category,
            1.1,
            "Normal",
            "Ineficiente",
            "Ineficiente",
            "Ineficiente",
        ),
        (grades.efficiency_category, 30, "Excelente", "Bueno", "Bueno", "Mejorable"),
        (grades.efficiency_category, 40, "Bueno", "Regular", "Regular", "Mejorable"),
        (
            grades.efficiency_category,
            50,
            "Regular",
            "Mejorable",
            "Mejorable",
            "Mejorable",
        ),
        (grades.cop_band, 2.5, "Ineficiente", "Aceptable", "Aceptable", "None"),
        (grades.cop_band, 3.5, "Aceptable", "Eficiente", "Eficiente", "None"),
        (
            grades.compliance_status,
            5,
            "Excelente",
            "Aceptable",
            "Aceptable",
            "Problema",
        ),
        (grades.compliance_status, 10, "Aceptable", "Problema", "Problema", "Problema"),
        (grades.product_risk, 5, "adecuado", "adecuado", "Monitorear", "adecuado"),
        (grades.product_risk, 10, "Monitorear", "Monitorear", "Riesgo", "adecuado"),
        (grades.hour_status, 8, "Normal", "Normal", "atención", "Normal"),
        (grades.hour_status, 15, "atención", "atención", "crítica", "Normal"),
        (grades.temp_status, 3, "OK", "OK", "Desviación", "OK"),
        (
            grades.defrost_efficiency,
            0.1,
            "Excelente",
            "Normal",
            "Normal",
            "Ineficiente",
        ),
        (
            grades.defrost_efficiency,
            0.2,
            "Normal",
            "Ineficiente",
            "Ineficiente",
            "Ineficiente",
        ),
        (grades.daily_defrost_frequency, 3, "Pocos", "Normal", "Normal", "Normal"),
        (grades.daily_defrost_frequency, 5, "Normal", "Normal", "Muchos", "Normal"),
        (
            grades.weekly_defrost_frequency,
            21,
            "Pocos",
            "adecuada",
            "adecuada",
            "adecuada",
        ),
        (
            grades.weekly_defrost_frequency,
            35,
            "adecuada",
            "adecuada",
            "Muchos",
            "adecuada",
        ),
        (grades.defrost_duration, 15, "cortos", "adecuada", "adecuada", "adecuada"),
        (grades.defrost_duration, 30, "adecuada", "adecuada", "largos", "adecuada"),
        (grades.defrost_energy_impact, 10, "bajo", "bajo", "moderado", "bajo"),
        (grades.defrost_energy_impact, 15, "moderado", "moderado", "Alto", "bajo"),
        (grades.alarm_severity, 0, "Sin", "Sin", "menores", "críticas"),
        (grades.alarm_severity, 5, "menores", "menores", "moderadas", "críticas"),
        (grades.alarm_severity, 15, "moderadas", "moderadas", "críticas", "críticas"),
        (grades.shift, 6, "Noche", "Mañana", "Mañana", "Noche"),
        (grades.shift, 14, "Mañana", "Mañana", "Tarde", "Noche"),
        (grades.shift, 22, "Tarde", "Tarde", "Noche", "Noche"),
    ],
)
def test_grades_at_threshold_boundaries(spark, grade, limit, below, on, above, unknown):
    values_df = create_df(
        spark, "x double", zip([limit - 1e-9, limit, limit + 1e-9, None])
    )
    labels = [str(label) for (label,) in values_df.select(grade("x")).collect()]
    for expected_word, label in zip((below, on, above, unknown), labels):
        assert expected_word in label


def test_primary_alarm_type_prefers_pressure_on_ties(spark):
    counts_df = create_df(
        spark, "t int, l int, h int", [(2, 1, 1), (2, 2, 1), (2, 0, 2), (0, 1, 1)]
    )
    labels = counts_df.selectExpr(
        grades.primary_alarm_type_sql("t", "l", "h")
    ).collect()
    assert [row[0] for row in labels] == [
        "Temperatura",
        "Presión Baja",
        *["Presión Alta"] * 2,
    ]


@pytest.mark.parametrize(
    ("values", "failed"),
    [
        ({"timestamp_utc": parse_timestamp("2024-01-01"), "temp_cabinet": -40.0}, None),
        ({"timestamp_utc": parse_timestamp("2024-04-01"), "temp_cabinet": 10.0}, None),
        ({"power_consumption_kw": 0.0, "data_quality": "suspect"}, None),
        (
            {
                "timestamp_utc": parse_timestamp("2024-04-01 00:00:01"),
                "temp_cabinet": 85.0,
            },
            "timestamp",
        ),
        ({"temp_cabinet": None, "power_consumption_kw": -1.0}, "temperature"),
        ({"power_consumption_kw": None, "data_quality": "bad"}, "power"),
        ({"data_quality": "good "}, "quality"),
        ({"data_quality": None}, "quality"),
    ],
)
def test_reports_first_failed_sanity_check(spark, values, failed):
    reading_df = create_df(spark, READINGS, [make_reading("A", "2024-02-01", **values)])
    assert (
        reading_df.select(
            failed_sanity_check(clock.timestamp_literal(parse_timestamp("2024-04-01")))
        ).first()[0]
        == failed
    )
