"""Tests for generic operators against brute-force results, with skewed keys, ties and nulls."""

import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from coldstore.operators import sizes
from coldstore.operators.cumulative import exact_median, with_running_total, with_rank
from coldstore.operators.joins import (
    find_skewed_keys,
    join_lookup,
    salted_join,
    tiled_join,
    filter_new_rows,
)
from coldstore.operators.look_back import LookbackWindow
from coldstore.operators.picking import first_per_key, last_per_key, nulls_last
from coldstore.operators.rolling import with_rolling_mean
from coldstore.operators.salts import with_deterministic_salt
from coldstore.operators.spans import find_minute_runs
from tests.compare import assert_same_rows
from tests.tables import parse_timestamp, create_df

EDGE_CASE_FLOATS = [
    -1e300,
    -2.0,
    -5e-324,
    -0.0,
    0.0,
    5e-324,
    1.0,
    1.0000000000000002,
    1e300,
]


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows across many partitions, with a third of the rows on key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997)
    return spark.range(60_000, numPartitions=24).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "id * 10 AS fact")
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


def test_lookup_join_distributes_skewed_key_across_tasks(
    spark, skewed, no_broadcasts, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = join_lookup(skewed, spark.range(997).selectExpr("id AS key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert [row.key for row in find_skewed_keys(skewed, ["key"]).collect()] == [0]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 10


def test_lookup_join_distributes_duplicates_from_single_file(
    spark, tmp_path, no_broadcasts, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")
    spark.range(60_000, numPartitions=1).selectExpr("0L AS key").write.parquet(
        f"{tmp_path}/copies"
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/copies").filter("key >= 0")
    joined_df = join_lookup(
        duplicates_df, spark.range(9).selectExpr("id AS key"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 5


def test_tiled_join_matches_plain_join(spark):
    def make_join_input(column, key_counts):
        rows = [(key, i) for key, count in key_counts.items() for i in range(count)]
        return create_df(spark, f"key string, {column} int", rows)

    left_df = make_join_input(
        "x", {"both": 40, "first": 50, "second": 2, "few": 3, "alone": 30, None: 30}
    )
    right_df = make_join_input(
        "y", {"both": 35, "first": 1, "second": 60, "few": 2, None: 30}
    )
    tiled_df = tiled_join(left_df, right_df, ["key"], tile_rows=8)
    expected_df = left_df.join(right_df, "key")
    assert tiled_df.columns == expected_df.columns
    assert Counter(tiled_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("counts", [(300, 200), (1, 60_000), (60_000, 1)])
def test_tiled_join_distributes_skewed_key_across_tasks(
    spark, no_broadcasts, configure, counts
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")
    left_df, right_df = (
        spark.range(count).selectExpr("0 AS key", f"id AS n{count}") for count in counts
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 10


def test_salt_uses_file_row_index_only_when_stable(spark, tmp_path):
    def collect_salts(df):
        return [
            row.salt
            for row in with_deterministic_salt(df.coalesce(1), "salt").collect()
        ]

    for file_format in ("parquet", "json"):
        spark.range(3, numPartitions=1).write.save(
            f"{tmp_path}/{file_format}", file_format
        )
    parquet_df = spark.read.parquet(f"{tmp_path}/parquet")
    assert collect_salts(parquet_df) == [0, 1, 2]
    assert (
        collect_salts(parquet_df.distinct())
        == collect_salts(spark.read.json(f"{tmp_path}/json"))
        == [0, 0, 0]
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", 5 * sizes.MEGABYTE)
    lookup_df = spark.range(1_000_000).selectExpr("id", "string(id) AS text")
    assert not sizes.fits_broadcast(lookup_df)
    assert sizes.fits_broadcast(lookup_df.filter("id < 1000"))


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_filter_new_rows_keeps_duplicates_of_new_keys(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    incoming_df, existing_df = (
        create_df(spark, "key string", zip(keys)) for keys in ("aabbc", "bbbbd")
    )
    assert_same_rows(
        filter_new_rows(incoming_df, existing_df, ["key"]).collect(), zip("aac")
    )


def test_first_and_last_per_key_return_whole_rows(spark):
    df = create_df(
        spark,
        "key int, time int, x string",
        [(1, None, "a"), (1, 2, None), (1, 3, "c")],
    )
    assert first_per_key(df, ["key"], ["time"]).collect() == [(1, None, "a")]
    first_with_count_df = first_per_key(df, ["key"], nulls_last("time"), n=F.count("*"))
    assert first_with_count_df.collect() == [(1, 2, None, 3)]
    assert last_per_key(df, ["key"], ["time"]).collect() == [(1, 3, "c")]


def test_running_totals_carry_across_blocks(spark):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), time, rng.choice([None, -2, 1, 5])) for time in range(300)
    ]
    rows += [("empty", time, None) for time in range(30)] + [
        ("empty", 99, 7),
        ("empty", 120, None),
    ]

    def compute_expected_total(key, time):
        amounts = [x for k, t, x in rows if k == key and t <= time and x is not None]
        return sum(amounts) if amounts else None

    df = create_df(spark, "key string, time int, x int", rows)
    result_df = with_running_total(
        df, ["key"], "time", F.floor(df.time / 7), "x", "total"
    )
    assert_same_rows(
        result_df.collect(),
        [(key, time, x, compute_expected_total(key, time)) for key, time, x in rows],
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_rank_is_one_plus_count_of_smaller_values(spark, within):
    rng = Random(2)
    values = [
        *EDGE_CASE_FLOATS,
        None,
        None,
        *[7.5] * 100,
        *(rng.gauss(7.5, 0.05) for _ in range(200)),
    ]
    rows = [(rng.choice("ab"), value) for value in values]

    def compute_expected_rank(key, value):
        group_values = [x for k, x in rows if k == key or not within]
        return (
            1
            if value is None
            else 1 + sum(x is None or x < value for x in group_values)
        )

    df = create_df(
        spark, "id int, key string, x double", [(i, *row) for i, row in enumerate(rows)]
    )
    result_df = with_rank(df, "x", "rank", within, spread_by="id").drop("id")
    assert_same_rows(
        result_df.collect(),
        [(key, x, compute_expected_rank(key, x)) for key, x in rows],
    )


def test_rank_distributes_tied_rows_across_tasks(skewed, no_broadcasts, configure):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")
    ranked_df = with_rank(skewed, "key", "rank", spread_by="id")
    ties_per_partition = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("rank") == 1))
        .collect()
    )
    assert (
        sum(count for _, count in ties_per_partition)
        == skewed.filter("key = 0").count()
    )
    assert max(count for _, count in ties_per_partition) < 20_000 / 4


def test_medians_are_exact(spark):
    rng = Random(4)
    value_pool = [*EDGE_CASE_FLOATS, *(rng.gauss(2.5, 0.01) for _ in range(40))]
    value_counts = [
        (key, rng.choice(value_pool), rng.choice([1, 1, 2, 30]))
        for key in range(60)
        for _ in range(key // 2 + 1)
    ]
    expected = [
        (key, statistics.median(x for _, x, count in group for _ in range(count)))
        for key, group in groupby(value_counts, lambda row: row[0])
    ]
    result_df = exact_median(
        create_df(spark, "key int, x double, n int", value_counts),
        ["key"],
        "x",
        "n",
        "m",
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    ("slices", "block_lengths"),
    [
        (2, [50]),
        (9, [1, 50]),
        (150, [25, 100]),
        (2, [3]),
        (2, [3, 12, 48]),
        (2, [5000]),
    ],
)
def test_rolling_mean_is_independent_of_partitioning(
    spark, configure, slices, block_lengths
):
    configure("spark.sql.shuffle.partitions", str(slices))
    configure("spark.sql.adaptive.enabled", "false")
    rng = Random(5)
    rows = [
        (rng.choice("aaabc"), t, rng.choice([None, 0.0, 1.0, 9.0])) for t in range(400)
    ]
    rows += [("a", 1000, 50.0)] * 200 + [("a", 1001, 0.0)]

    expected = []
    for _, group in groupby(sorted(rows, key=lambda row: row[:2]), lambda row: row[0]):
        series = list(group)
        for i, (key, time, x) in enumerate(series):
            window_values = [
                row[2] for row in series[max(i - 5, 0) : i + 1] if row[2] is not None
            ]
            if x is not None and abs(x - statistics.mean(window_values)) > 2:
                expected.append((key, time, x, statistics.mean(window_values)))

    df = create_df(spark, "key string, time int, x double", rows).repartition(6)
    is_outlier = F.abs(F.col("x") - F.col("mean")) > 2
    blocks = [F.floor(F.col("time") / length) for length in block_lengths]
    result_df = with_rolling_mean(
        df, ["key"], ["time"], blocks, "x", 5, "mean", is_outlier
    )
    assert_same_rows(result_df.collect(), expected)


def test_lookback_totals_are_exact_for_overlapping_windows(spark):
    rng = Random(7)
    timestamps = [
        parse_timestamp("2024-01-31 22:00", step * 2.5) for step in range(100)
    ]
    timestamps += [timestamp + timedelta.resolution for timestamp in timestamps]
    rows = [
        (key, timestamp, rng.randint(1, 99))
        for key in "ab"
        for timestamp in rng.sample(timestamps, 90)
    ]
    events = [(rng.choice("aabc"), rng.choice(timestamps)) for _ in range(300)]

    def compute_expected_totals(key, end):
        start = end - timedelta(minutes=30)
        values = [
            x for k, timestamp, x in rows if k == key and start <= timestamp < end
        ]
        return (sum(values), min(values)) if values else (None, None)

    lookback = LookbackWindow(
        create_df(spark, "key string, at timestamp_ntz", events), "key", "at", 30
    )
    candidates_df = lookback.near(
        create_df(spark, "key string, timestamp_utc timestamp_ntz, x long", rows)
    )
    result_df = lookback.totals(
        candidates_df, {"sum": (F.sum, "x"), "min": (F.min, "x")}
    )
    assert_same_rows(
        result_df.collect(),
        [(*event, *compute_expected_totals(*event)) for event in set(events)],
    )


def test_finds_minute_runs_and_adjacent_runs_across_day_boundaries(spark):
    rng, rows, expected = Random(6), [], []
    for key in range(12):
        runs, minute = [], rng.choice([0, 1430, 1439])
        for _ in range(rng.randint(1, 14)):
            length = rng.choice([1, 1, 2, 10, 1440 - minute % 1440, 3000])
            runs.append((minute, minute + length - 1))
            rows += [
                (key, run_minute, 1) for run_minute in range(minute, minute + length)
            ]
            minute += length + rng.choice([1, 1, 2, 700, 1440])
        for previous_run, run, next_run in zip(
            [(None, None), *runs], runs, [*runs[1:], (None, None)]
        ):
            expected.append(
                (key, *run, run[1] - run[0] + 1, *previous_run, next_run[0])
            )

    result_df = find_minute_runs(
        create_df(spark, "key int, minute long, n int", rows), ["key"], {"n": F.sum}
    )
    assert_same_rows(result_df.collect(), expected)
