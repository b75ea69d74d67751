"""Helpers for distributing this package to executors and running its code there."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldstore.sources.folders import Location, create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "coldstore-modules.zip"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow`, distributing this package first so executors need not install it."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _distribute_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    # If the package is not a directory, it was submitted as an archive and is already distributed.
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    archive_path = Location(spark, create_scratch_folder(spark)) / _ARCHIVE_NAME
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(archive_path))
