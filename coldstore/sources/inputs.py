"""Batch and streaming readers for the input tables in a directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldstore.sources.definitions import TableDefinition
from coldstore.sources.feeds import FAILURES
from coldstore.sources.folders import Location
from coldstore.sources.tables import READINGS, STORES
from coldstore.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory that stores each table as a `<name>.parquet` file or subdirectory.

    Tables are read with their declared schemas, without schema inference. A warehouse directory
    is also supported, so every report can run on the loaded tables.
    """

    spark: SparkSession
    folder: str

    def read(self, table: TableDefinition) -> DataFrame:
        """Read a table as a batch DataFrame."""
        if warehouse_table := self._in_warehouse(table):
            return warehouse_table.read()
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def has(self, table: TableDefinition) -> bool:
        """Return whether the table exists, excluding warehouse tables defined but never loaded."""
        if warehouse_table := self._in_warehouse(table):
            return not warehouse_table.is_new()
        return Location(self.spark, self._path(table)).exists()

    def stream(
        self, table: TableDefinition, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up files as they arrive."""
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if warehouse_table := self._in_warehouse(table):
            stream_df = reader.parquet(
                str(warehouse_table.location), recursiveFileLookup=True
            )
            return (
                stream_df.filter(warehouse_table.retains())
                if table.partition_by
                else stream_df
            )
        if not Location(self.spark, self._path(table)).exists():
            raise FileNotFoundError(self._path(table))
        # The file stream source rejects a path to a single file, but accepts a glob matching one.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self.folder))
        return reader.parquet(f"{escaped_dir}/{{{table.name}.parquet}}")

    def check_schema(self, table: TableDefinition) -> None:
        """Raise if a declared column is missing or mistyped. Missing columns would read as null."""
        if self._in_warehouse(table):
            return
        actual_types = dict(self.spark.read.parquet(self._path(table)).dtypes)
        mismatched = [
            column.name
            for column in table.fields
            if actual_types.get(column.name) != column.type
        ]
        if mismatched:
            raise ValueError(
                f"{table.name} has missing or mistyped columns: {', '.join(mismatched)}"
            )

    @property
    def readings(self) -> DataFrame:
        """The sensor readings."""
        return self.read(READINGS)

    @property
    def stores(self) -> DataFrame:
        """The store master table."""
        return self.read(STORES)

    @property
    def failures(self) -> DataFrame:
        """The equipment failure reports."""
        return self.read(FAILURES)

    def _path(self, table: TableDefinition) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def _in_warehouse(self, table: TableDefinition) -> Table | None:
        if not Warehouse.holds(self.spark, self.folder, table):
            return None
        return Warehouse(self.spark, self.folder).table(table)
