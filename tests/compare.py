"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# DuckDB multiplies by a power of ten before rounding, so floating-point error can misround ties
# such as 4.725. Rounding the decimal string representation is exact.
_DECIMAL_ROUND_MACRO = """
    create macro round(x, places) as
    system.main.round(x::double::varchar::decimal(38, 20), places)::varchar::double
"""


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute(_DECIMAL_ROUND_MACRO)
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as from read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows as tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted)
        assert all(
            map(_values_match, found, wanted)
        ), f"\nfound  {tuple(found)}\nwanted {tuple(wanted)}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values, then rounded floats, so precision errors don't affect the order."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [
        round(value + 1e-7 / 3, 5) for value in row if isinstance(value, float)
    ]
