"""Fault injection helpers for testing that jobs can restart after a crash."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstore.sources.warehouse import Table, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def torn_write(number: int) -> Iterator[None]:
    """Crash during table write `number` (1-based), committing only some of its rows."""
    original_insert = Table._insert
    write_counter = itertools.count(1)

    def insert_or_crash(table: Table, rows: DataFrame, overwrite: bool) -> None:
        if next(write_counter) != number:
            original_insert(table, rows, overwrite)
            return
        subset_filter = F.hash(table.definition.columns[0]) % 2 == 0
        original_insert(table, rows.filter(subset_filter), overwrite)
        raise SimulatedCrash(f"while writing {table.name}")

    with patch.object(Table, "_insert", insert_or_crash):
        yield


def clear_catalog(warehouse: Warehouse) -> Warehouse:
    """Drop catalog entries but keep the data files, simulating a restart without a metastore."""
    for table in warehouse.spark.catalog.listTables(warehouse.database):
        if not table.isTemporary:
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            warehouse.spark.sql(f"DROP {object_type} {warehouse.database}.{table.name}")
    return Warehouse(warehouse.spark, str(warehouse.location))


def run_with_crashes(
    run_job: Callable[[], DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Rerun a job until it completes, crashing attempt N during its Nth write."""
    for attempt in itertools.count(1):
        try:
            with torn_write(attempt):
                result = run_job()
        except (SimulatedCrash, StreamingQueryException) as exc:
            assert "while writing" in str(exc)
            clear_catalog(warehouse)
        else:
            assert attempt > 1, "the job wrote nothing"
            return result
