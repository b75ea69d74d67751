"""Materialize a DataFrame so that it is computed once and can be read several times.

Spark otherwise repeats the scan behind an aggregate for every branch that uses it. All copies are
stored in the shared checkpoint folder, so they survive executor loss.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from coldstore.sources.folders import (
    Location,
    get_checkpoint_folder,
    create_scratch_folder,
)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. This is the fastest option for aggregates."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet: slower to set up than a checkpoint, much faster to reread."""
    spark = rows.sparkSession
    return materialize_to_folder(Location(spark, create_scratch_folder(spark)), rows)


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of `rows`, deleted on exit as long-running streams require."""
    spark = rows.sparkSession
    with Location(spark, get_checkpoint_folder(spark)).work_folder() as folder:
        yield materialize_to_folder(folder, rows)


def materialize_to_folder(folder: Location, rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet to a new subfolder named `rows` and read them back."""
    rows.write.parquet(str(folder / "rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder / "rows"))
