"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldstore.llm.texts import byte_lengths
from coldstore.llm.workers import Batches, map_batches
from coldstore.sources.folders import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, cleaning up its upstream shuffle files."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `materialize_parquet`, but bucketed so grouping or joining by `key` avoids a shuffle.

    Each task writes one file per bucket it has rows for, so repartition by `key` first.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    with _enable_shuffle_cleanup(spark):
        df.write.bucketBy(
            min(get_shuffle_partitions(spark), max_buckets), key
        ).saveAsTable(
            table_name,
            format="parquet",
            compression="zstd",
            path=f"{create_scratch_folder(spark)}/rows",
        )
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the file locations and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


class DocumentBlocks:
    """A materialized copy of the documents, split into size-limited blocks and bucketed by block.

    Operators look up corpus-wide data once per block rather than once per occurrence, so even a
    hot key costs only one row per block. Only the lookup results are shuffled, never the texts.
    Adds the columns `block` (the block id) and `row` (the index within the block).
    """

    def __init__(self, docs: DataFrame, block_bytes: int):
        schema = (
            StructType(list(docs.schema)).add("block", "long").add("row", "integer")
        )
        self.rows = materialize_bucketed(
            map_batches(docs, partial(_assign_block_ids, block_bytes), schema), "block"
        )

    def each(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply `func` to each block's documents, sorted by `row`."""
        return self.rows.groupBy("block").applyInArrow(
            lambda docs: func(_sort_by_row(docs)), schema
        )

    def each_with(
        self,
        lookup_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the documents with `lookup_df` by `block` and apply `func` to each cogroup."""
        # toDF assigns new attribute ids, avoiding ambiguity with columns derived from `self.rows`.
        by_block = lookup_df.toDF(*lookup_df.columns).groupBy("block")
        cogrouped = self.rows.groupBy("block").cogroup(by_block)
        return cogrouped.applyInArrow(
            lambda docs, lookup: func(_sort_by_row(docs), lookup), schema
        )


def build_block_table(docs: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Build a table from `columns`, with the block id of `docs` as the first column."""
    table = pa.table(columns)
    return table.add_column(0, "block", pa.repeat(docs["block"][0], table.num_rows))


def _assign_block_ids(block_bytes: int, batches: Batches) -> Batches:
    # A fixed per-row overhead caps the number of rows in a block, even when the texts are empty.
    row_overhead = 64
    block_id = TaskContext.get().partitionId() << 32
    row_index = 0
    used_bytes = 0
    for batch in batches:
        block_ids, row_indices = [], []
        for size in (byte_lengths(batch["text"]) + row_overhead).tolist():
            if row_index and used_bytes + size > block_bytes:
                block_id = block_id + 1
                row_index = 0
                used_bytes = 0
            block_ids.append(block_id)
            row_indices.append(row_index)
            row_index = row_index + 1
            used_bytes = used_bytes + size
        with_block_ids = batch.append_column("block", pa.array(block_ids, pa.int64()))
        yield with_block_ids.append_column("row", pa.array(row_indices, pa.int32()))


def _sort_by_row(docs: pa.Table) -> pa.Table:
    is_sorted = np.array_equal(docs["row"].to_numpy(), np.arange(docs.num_rows))
    return docs if is_sorted else docs.sort_by("row")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
