"""A warehouse of external Parquet tables under one folder, registered in the Spark catalog.

Plain Parquet has no MERGE, UPDATE or NOT NULL enforcement, so `Table` provides the safe write
operations that the jobs need. Each table assumes a single writer at a time.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.clock import day_of
from coldstore.operators.joins import filter_new_rows
from coldstore.operators.reuse import working_copy
from coldstore.operators.salts import with_deterministic_salt
from coldstore.operators.sizes import MEGABYTE, estimate_size_bytes
from coldstore.sources.catalog import CatalogTable
from coldstore.sources.definitions import (
    DAY_PARTITION,
    TableDefinition,
    quote_identifier,
    sql_text,
)
from coldstore.sources.folders import (
    Location,
    create_isolated_writer,
    create_scratch_folder,
)
from coldstore.sources.journal import WriteAheadLog

log = logging.getLogger(__name__)

# Writes up to this size use a few tasks and produce one file per partition.
_SMALL_WRITE_BYTES = 64 * MEGABYTE
_SMALL_WRITE_TASKS = 8

_WAREHOUSE_MARKER = "_warehouse"

# Write-ahead log entries with this column overwrite the whole table, not just their partitions.
_FULL_OVERWRITE_COLUMN = "_replaces_all"


class Warehouse:
    """A catalog database whose tables are stored under `folder`.

    If `folder` is omitted, a scratch folder is used for the lifetime of the application. The
    database name is derived from the path, so the same folder is never registered twice.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.location = Location(spark, folder or create_scratch_folder(spark))
        digest = hashlib.sha256(str(self.location).encode()).hexdigest()
        self.database = f"coldstore_{digest[:12]}"
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} "
            f"LOCATION {sql_text(str(self.location))}"
        )
        (self.location / _WAREHOUSE_MARKER).touch()

    @staticmethod
    def holds(spark: SparkSession, folder: str, definition: TableDefinition) -> bool:
        """Return whether `folder` is a warehouse containing the table, without creating either."""
        location = Location(spark, folder)
        return all(
            (location / name).exists() for name in (_WAREHOUSE_MARKER, definition.name)
        )

    def table(self, definition: TableDefinition) -> "Table":
        """Open a table, creating it if it does not exist."""
        if definition.name not in self._tables:
            table = Table(self, definition)
            table.open()
            self._tables[definition.name] = table
        return self._tables[definition.name]

    def journal(self, name: str) -> WriteAheadLog:
        """Return the write-ahead log for the named table or job."""
        return WriteAheadLog(self.spark, self.location / f"_journals/{name}")


class Table(CatalogTable):
    """A warehouse table.

    Writes resolve columns by name and fill missing columns with their defaults.
    """

    def __init__(self, warehouse: Warehouse, definition: TableDefinition):
        super().__init__(
            warehouse.spark, warehouse.database, warehouse.location, definition
        )
        self._journal = warehouse.journal(definition.name)

    def read(self) -> DataFrame:
        """Read the table, overlaying pending log entries so a partial rewrite appears complete."""
        df = super().read()
        partition_col = self.definition.partition_column
        for pending_df in self._journal.pending():
            if partition_col is None or _FULL_OVERWRITE_COLUMN in pending_df.columns:
                df = pending_df.drop(_FULL_OVERWRITE_COLUMN)
            else:
                df = df.filter(~self._in_partitions_of(pending_df)).unionByName(
                    pending_df
                )
        return df

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self.location.has_children() and not self._journal.pending()

    def retains(self) -> Column:
        """Return a predicate matching incoming rows within the table's retention period."""
        return day_of(self.definition.partition_by) >= F.expr(
            f"DATE '{self.first_kept()}'"
        )

    def read_around(self, rows: DataFrame, time_col: str | None = None) -> DataFrame:
        """Read only the partitions that `rows` fall into, based on `time_col` if given."""
        if self.definition.partition_by is None:
            return self.read()
        return self.read().filter(self._in_partitions_of(rows, time_col))

    def read_near(self, rows: DataFrame, time_col: str | None = None) -> DataFrame:
        """Like `read_around`, but limited to the range of `rows` in the first clustering column.

        Files are sorted by that column, so a single store's backlog skips most of each partition.
        """
        existing_df = self.read_around(rows, time_col)
        for column in self.definition.cluster_by[:1]:
            min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
            existing_df = existing_df.filter(
                F.col(column).between(min_value, max_value)
            )
        return existing_df

    def fill_once(self, get_initial_rows: Callable[[], DataFrame]) -> "Table":
        """Run the initial load, or retry it if interrupted. A loaded table is left unchanged."""
        started_marker = self._notes / "filling_begun"
        completed_marker = self._notes / "filled"
        if self.is_new() or (started_marker.exists() and not completed_marker.exists()):
            started_marker.touch()
            self.overwrite(get_initial_rows())
            completed_marker.touch()
        else:
            log.info("%s is already loaded and keeps its rows", self.name)
        return self

    def is_retry(self, load_name: str) -> bool:
        """Mark the named load as started and return whether it had been started before."""
        marker = self._notes / f"loads/{load_name}"
        already_started = marker.exists()
        marker.touch()
        return already_started

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._recover()
        self._insert(rows, overwrite=False)

    def append_and_read_back(self, rows: DataFrame) -> DataFrame:
        """Append rows and read back all new files. Raise if a file was removed concurrently."""
        files_before = self.file_names()
        self.append(rows)
        files_after = self.file_names()
        if not files_before <= files_after:
            raise RuntimeError(f"another job changed {self.name} during an append")
        return self.read_files(files_after - files_before)

    def file_names(self) -> set[str]:
        """Return the table's data file names, which are unique across writes."""
        return {path.rpartition("/")[2] for path in super().read().inputFiles()}

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read the named data files without opening any others."""
        quoted_names = ", ".join(map(sql_text, ["", *names]))
        return super().read().filter(f"_metadata.file_name IN ({quoted_names})")

    def insert_new(
        self, rows: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> None:
        """Idempotently insert rows whose key does not yet exist for their day and store.

        `among` filters the existing rows that are checked for matching keys.
        """
        self._recover()
        if self.is_new():
            self.append(rows)
            return
        with working_copy(rows) as incoming_df:
            existing_df = self.read_near(incoming_df)
            self.append(
                filter_new_rows(
                    incoming_df,
                    existing_df if among is None else existing_df.filter(among),
                    keys,
                )
            )

    def overwrite(self, rows: DataFrame, whole: bool = False) -> None:
        """Overwrite the partitions in `rows`, or the entire table if `whole` or unpartitioned.

        Use this only for data that can be recomputed after an interruption; otherwise use `rewrite`.
        """
        self._recover()
        self._replace(_with_overwrite_flag(rows, whole))

    def rewrite(
        self, transform_fn: Callable[[DataFrame], DataFrame], whole: bool = False
    ) -> None:
        """Overwrite with the result of applying `transform_fn` to the table's current rows.

        The new rows go to the write-ahead log before any existing data is modified. After an
        interruption, readers see the logged rows, and the next write completes this one first.
        """
        self._recover()
        self._journal.run(
            _with_overwrite_flag(self._conform(transform_fn(self.read())), whole),
            self._replace,
        )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that `rows` fall into with `merge_fn(existing rows, rows)`."""
        self._recover()
        if self.is_new():
            self.overwrite(rows)
            return
        with working_copy(rows) as incoming_df:
            self.rewrite(
                lambda _: merge_fn(
                    self.read_around(incoming_df).select(incoming_df.columns),
                    incoming_df,
                )
            )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.merge(
            rows,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(keys), "anti"
            ).unionByName(new_df),
        )

    def _in_partitions_of(self, rows: DataFrame, time_col: str | None = None) -> Column:
        # Collects at most one value per calendar day to the driver.
        days = rows.agg(
            F.collect_set(day_of(time_col or self.definition.partition_by))
        ).first()[0]
        return F.col(self.definition.partition_column).isin(days)

    def _recover(self) -> None:
        """Replay any interrupted rewrite from the write-ahead log."""
        self._journal.recover(self._replace)

    def _replace(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=True)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        writer = create_isolated_writer(self._cluster(self._conform(rows)))
        writer.option(
            "partitionOverwriteMode",
            "static" if _FULL_OVERWRITE_COLUMN in rows.columns else "dynamic",
        )
        with self.location.owning_new_subfolders():
            writer.parquet(
                str(self.location),
                mode="overwrite" if overwrite else "append",
                partitionBy=self.definition.partition_column,
            )
        self._refresh()

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table schema. A null in a required column fails the whole write."""
        definition, input_columns, target_df = (
            self.definition,
            rows.columns,
            super().read(),
        )

        def build_column_expr(name: str, data_type: str) -> str:
            if name == DAY_PARTITION:
                expr = f"to_date({quote_identifier(definition.partition_by)})"
            else:
                expr = (
                    quote_identifier(name)
                    if name in input_columns
                    else definition.default(name)
                )
            if name in definition.required:
                error_message = sql_text(f"{definition.name}.{name} must not be null")
                expr = f"coalesce({expr}, raise_error({error_message}))"
            return f"CAST({expr} AS {data_type}) AS {quote_identifier(name)}"

        return rows.selectExpr(
            *(
                build_column_expr(name, data_type)
                for name, data_type in target_df.dtypes
            )
        )

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort rows so each file covers a narrow key range within a partition.

        Range partitioning spreads a skewed day or store across as many tasks as needed. A
        deterministic salt is the last range key, so even duplicate rows can be split across tasks.
        """
        partition_col = self.definition.partition_column
        if partition_col is None:
            return rows
        sort_cols = [partition_col, *self.definition.cluster_by]
        if estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
            repartitioned_df = rows.repartition(_SMALL_WRITE_TASKS, partition_col)
        else:
            salted_df = with_deterministic_salt(rows, "_origin")
            repartitioned_df = salted_df.repartitionByRange(*sort_cols, "_origin").drop(
                "_origin"
            )
        return repartitioned_df.sortWithinPartitions(*sort_cols)


def _with_overwrite_flag(rows: DataFrame, whole: bool) -> DataFrame:
    return rows.withColumn(_FULL_OVERWRITE_COLUMN, F.lit(True)) if whole else rows
