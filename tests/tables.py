"""Helpers for building small input tables in tests."""

import itertools
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldstore.sources import feeds, tables
from coldstore.sources.definitions import TableDefinition

INPUT_TABLES = (
    tables.STORES,
    tables.READINGS,
    tables.STAGING,
    feeds.STORE_ENTRIES,
    feeds.UPLOADS,
    feeds.GATEWAY_MESSAGES,
    feeds.METER_FRAMES,
    feeds.EXPORT_LINES,
    feeds.STORE_REPORTS,
    feeds.FAILURES,
    feeds.WATERMARKS,
    feeds.PLANTS,
    feeds.REFRIGERANT_SHEETS,
)

_id_counter = itertools.count()


def parse_timestamp(text: str, offset_minutes: float = 0) -> datetime:
    """Parse an ISO timestamp and add an optional offset in minutes."""
    return datetime.fromisoformat(text) + timedelta(minutes=offset_minutes)


def store(name: str, **values) -> dict:
    """Build a store row, by default an active 100 m² fruit store with a 4 °C target."""
    defaults = {
        "cabinet_type": "fruit",
        "target_operation_temp": 4.0,
        "square_meters": 100.0,
    }
    return {"installation_id": name, "is_active": True, **defaults, **values}


def make_reading(name: str, timestamp: str | datetime, **values) -> dict:
    """Build a reading row with valid defaults and a unique measurement id."""
    timestamp = parse_timestamp(timestamp) if isinstance(timestamp, str) else timestamp
    return {
        "measurement_id": f"m{next(_id_counter):07d}",
        "installation_id": name,
        "timestamp_utc": timestamp,
        "temp_cabinet": 4.0,
        "power_consumption_kw": 6.0,
        "compressor_status": True,
        "defrost_cycle_active": False,
        "data_quality": "good",
        "ingestion_timestamp": timestamp,
        **values,
    }


def create_df(
    spark: SparkSession, table: TableDefinition | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow(table, rows), _schema(table))


def append_input_rows(
    data_dir: Path, table: TableDefinition, rows: Iterable[dict]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow(table, rows), table_dir / f"part-{next(_id_counter):07d}.parquet"
    )


def write_inputs(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables from rows keyed by table name. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        append_input_rows(data_dir, table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def _schema(table: TableDefinition | str) -> StructType:
    return StructType.fromDDL(table if isinstance(table, str) else table.schema)


def _to_arrow(table: TableDefinition | str, rows: Iterable) -> pa.Table:
    schema = to_arrow_schema(_schema(table))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
