"""Test small, hand-calculated examples as a check independent of the reference SQL."""

import statistics
from datetime import date

import pytest

from coldstore.anomalies.clipping import compute_sigma_clipped_baselines
from coldstore.defrost.cycles import compute_recovery_times
from coldstore.energy.consumption import reconcile_meter
from coldstore.energy.cop import measured_cop, compute_monthly_cop
from coldstore.kpis.drill_through import store_drill_through
from coldstore.kpis.monthly import compute_monthly_kpis
from coldstore.maintenance.compressors import count_monthly_starts
from coldstore.maintenance.leaks import compute_daily_deficits
from coldstore.sources.feeds import PLANTS, REFRIGERANT_SHEETS
from coldstore.sources.tables import READINGS, STORES
from coldstore.statements import statement
from coldstore.temperature.doors import aggregate_door_phases
from coldstore.temperature.series import interpolate_gaps
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import parse_timestamp, create_df, make_reading, store

MIDNIGHT = "2024-02-01 00:00"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
EVE = date(2024, 1, 31)


def create_time_series(spark, column, values_by_minute):
    """Create readings for store A from a mapping of minutes after MIDNIGHT to column values."""
    rows = [
        make_reading("A", parse_timestamp(MIDNIGHT, minute), **{column: x})
        for minute, x in values_by_minute.items()
    ]
    return create_df(spark, READINGS, rows)


def test_monthly_kpis(spark):
    rows = [
        make_reading(
            "A",
            parse_timestamp(MIDNIGHT, minute),
            energy_consumption_kwh=1000.0 + minute,
            temp_cabinet=7.0 if minute < 30 else 6.0,
            compressor_status=minute < 60,
            defrost_cycle_active=minute >= 90,
            data_quality="good" if minute % 4 else "bad",
            alarm_high_temp=minute < 2,
            alarm_low_pressure=minute < 3,
        )
        for minute in range(120)
    ]
    rows.append(
        make_reading(
            "B", MIDNIGHT, energy_consumption_kwh=5.0, power_consumption_kw=0.0
        )
    )
    kpis_df = compute_monthly_kpis(
        create_df(spark, READINGS, rows), create_df(spark, STORES, map(store, "AB"))
    )
    assert_same_rows(
        kpis_df.drop("kpi_id", "report_month").collect(),
        [
            (
                "A",
                1.19,
                119.0,
                6.0,
                6.0,
                6.0,
                1.0,
                1,
                2,
                6.25,
                0.5,
                13.75 / 6,
                2.0,
                75.0,
                3,
            ),
            ("B", 0.0, 0.0, 0.0, 0.0, 0.0, 1 / 60, 0, 0, 4.0, 0.0, None, 0.0, 100.0, 0),
        ],
    )


def test_compressor_starts_are_counted_across_long_gaps(spark):
    states = {
        -5000: True,
        -4999: False,
        -10: None,
        3000: True,
        3001: False,
        3001.5: True,
    }
    monthly_starts_df = count_monthly_starts(
        create_time_series(spark, "compressor_status", states)
    )
    assert sorted(monthly_starts_df.collect()) == [
        ("A", JANUARY, 1, 1, 0, 0, 50.0),
        ("A", FEBRUARY, 2, 0, 1, 0, 100.0),
    ]


def test_meter_reset_across_midnight_is_attributed_to_later_day(spark):
    meter_df = create_time_series(
        spark, "energy_consumption_kwh", {-3: 90, -2: 94, -1: None, 5: 2, 6: 3}
    )
    daily_df = reconcile_meter(meter_df).drop("power_kwh")
    assert sorted(daily_df.collect()) == [
        ("A", EVE, 4.0, 0, 4.0),
        ("A", FEBRUARY, 3.0, 1, 1.0),
    ]


def test_leak_deficit_carries_over_across_days(spark):
    pressures = {-4: 6.0, -3: 6.0, -2: 1.0, -1: 1.0, 0: 1.0, 1: 3.0, 3000: 3.0}
    assert_same_rows(
        compute_daily_deficits(
            create_time_series(spark, "pressure_suction", pressures)
        ).collect(),
        [
            ("A", EVE, 3.0, 3.7, 0, None),
            ("A", FEBRUARY, 3.0, 5.55, 2, parse_timestamp(MIDNIGHT)),
            ("A", date(2024, 2, 3), 3.0, 5.25, 1, parse_timestamp(MIDNIGHT, 3000)),
        ],
    )


def test_interpolates_gaps_up_to_thirty_minutes(spark):
    temps_df = create_time_series(
        spark, "temp_cabinet", {-33: 0.0, -1: -31.0, 7: 85.0, 30: 0.0}
    )
    expected = [
        ("A", parse_timestamp(MIDNIGHT, minute), minute - 30.0, 30)
        for minute in range(30)
    ]
    assert_same_rows(interpolate_gaps(temps_df).collect(), expected)


def test_phase_after_door_opening_lasts_exactly_ten_minutes(spark):
    doors_df = create_time_series(
        spark, "door_open", {-3.5: False, -3: True, -2: None, 7: False, 7.001: False}
    )
    phases = [
        row.door_phase
        for row in aggregate_door_phases(doors_df).orderBy("timestamp_utc").collect()
    ]
    assert phases == ["closed", "open", "after", "after", "closed"]


@pytest.mark.parametrize(
    ("settles_after", "recovery"), [(1, 1), (120, 120), (121, None)]
)
def test_defrost_recovery_times_out_after_two_hours(spark, settles_after, recovery):
    readings_df = create_time_series(
        spark, "defrost_cycle_active", {-1: True, 0: True, settles_after: False}
    )
    (cycle,) = compute_recovery_times(
        readings_df, create_df(spark, STORES, [store("A")])
    ).collect()
    assert (cycle.last_defrost_at, cycle.recovery_min) == (
        parse_timestamp(MIDNIGHT),
        recovery,
    )


@pytest.mark.parametrize(
    "temps",
    [
        [4.0, 5.0] * 20 + [10.0**exponent for exponent in range(2, 16, 2)],
        [1e6 + step / 1000 for step in range(50)] + [-99.9],
        [0.1] * 40 + [85.0],
        [3.0],
    ],
    ids=["more outliers than clips", "tiny variance", "stuck probe", "one value"],
)
def test_sigma_clipping_matches_python_reference(spark, temps):
    retained, iterations = temps, 0
    while iterations < 5 and len(retained) > 1:
        mean, threshold = statistics.mean(retained), 3 * statistics.stdev(retained)
        inliers = [temp for temp in retained if abs(temp - mean) <= threshold]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1

    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    expected = (
        iterations,
        len(retained),
        len(temps) - len(retained),
        statistics.mean(retained),
        stddev,
    )
    baselines_df = compute_sigma_clipped_baselines(
        create_time_series(spark, "temp_cabinet", dict(enumerate([*temps, None])))
    )
    assert_same_rows(
        [baselines_df.where("measure = 'temp_cabinet'").first()[2:]], [expected]
    )


def test_cop_for_textbook_cycle_and_unrated_plants(spark):
    # R134a evaporating at 0 deg C and condensing at 40 deg C, with 10 K and 20 K of superheat.
    saturation_points = [
        ("R134a", 2.93, 0, 200, 399, 0.87),
        ("R134a", 10.17, 40, 256, 419, 1.12),
    ]
    cycle = {
        "pressure_suction": 2.93,
        "pressure_discharge": 10.17,
        "temp_suction": 10.0,
        "temp_discharge": 60.0,
    }
    rows = [
        make_reading("A", parse_timestamp(MIDNIGHT, minute // 2), **cycle)
        for minute in range(60)
    ]
    edge_cases = [
        {"compressor_status": False},
        {"pressure_suction": None},
        {"temp_discharge": 31.0},
    ]
    rows += [
        make_reading("A", parse_timestamp(MIDNIGHT, 90), **cycle | overrides)
        for overrides in edge_cases
    ]
    rows += [
        make_reading(
            "B",
            MIDNIGHT,
            **cycle | {"pressure_suction": 1.917, "pressure_discharge": 9.156},
        ),
        make_reading("C", MIDNIGHT, **cycle | {"pressure_discharge": 25.0}),
        make_reading("D", MIDNIGHT, **cycle),
        make_reading("E", MIDNIGHT),
    ]
    plants = [(store_id, "R134a", "absolute") for store_id in "ACE"] + [
        ("B", " r134a", "Gauge")
    ]
    absolute_row, gauge_row, *unrated_rows = sorted(
        compute_monthly_cop(
            create_df(spark, READINGS, rows),
            create_df(spark, STORES, map(store, "ABCDE")),
            create_df(spark, PLANTS, plants),
            create_df(spark, REFRIGERANT_SHEETS, saturation_points * 2),
        ).collect()
    )

    suction_enthalpy = 399 + 10 * 0.87
    discharge_enthalpy = 419 + 20 * 1.12
    assert (absolute_row.cooling_hours, absolute_row.unrated_hours) == pytest.approx(
        (31 / 60, 1 / 60)
    )
    assert (absolute_row.unrated_reason, absolute_row.electrical_kwh) == (
        "impossible_cycle",
        3.0,
    )
    assert absolute_row.cop_measured == pytest.approx(
        0.93 * (suction_enthalpy - 256) / (discharge_enthalpy - suction_enthalpy)
    )
    assert absolute_row.heat_removed_kwh == pytest.approx(3 * absolute_row.cop_measured)
    assert absolute_row.carnot_cop == pytest.approx(273.15 / 40)
    assert gauge_row.cop_measured == pytest.approx(absolute_row.cop_measured, rel=1e-3)
    expected_reasons = ["not_on_data_sheet", "unknown_plant", "implausible_readings"]
    assert [row.unrated_reason for row in unrated_rows] == expected_reasons
    assert all(
        row.cop_measured is None and row.unrated_hours == 1 / 60 for row in unrated_rows
    )


def test_freezers_have_lower_cop_than_chillers(spark, data_root):
    monthly_pdf = measured_cop(spark, str(data_root / "sf0.01")).toPandas()
    median_cop = monthly_pdf.groupby("cabinet_type").cop_measured.median()
    assert 1 < median_cop["frozen"] < median_cop["fruit"] < 5
    is_rated = monthly_pdf.unrated_hours < monthly_pdf.cooling_hours
    assert is_rated.mean() > 0.8 and monthly_pdf.cop_measured[~is_rated].isna().all()
    assert (monthly_pdf.cop_measured < monthly_pdf.carnot_cop)[is_rated].all()


def test_drill_through_matches_reports(spark, awkward_dir):
    drill_through_df = store_drill_through(spark, awkward_dir).selectExpr(
        "installation_id",
        "latest_rank",
        "bigint(size(monthly_kpis)) AS months",
        "hourly_profile[0].avg_power_kw AS first_hour_kw",
        "alarm_readings",
        "anomalous_readings",
    )

    def build_store_subquery(agg_expr, report_name):
        source_sql = f"({statement(report_name)}) as r where r.installation_id = s.installation_id"
        return f"(select {agg_expr} from {source_sql})"

    expected_sql = f"""
        select
            installation_id,
            {build_store_subquery("last(efficiency_rank order by month)", "vw_benchmarking")} as latest_rank,
            {build_store_subquery("nullif(count(*), 0)", "vw_benchmarking")} as months,
            {build_store_subquery("first(avg_power_kw order by hour_of_day)", "hourly_patterns")}
                as first_hour_kw,
            {build_store_subquery("coalesce(sum(total_alarms), 0)::bigint", "vw_alarm_analysis")}
                as alarm_readings,
            {build_store_subquery("count(*)", "zscore_anomalies")} as anomalous_readings
        from installation_metadata as s
    """
    assert_matches_sql(drill_through_df, expected_sql, awkward_dir)
