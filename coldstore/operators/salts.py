"""Deterministic salting that can distribute even identical rows across tasks."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_deterministic_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Add `salt_col`, set to the Parquet row index if available and the partition ID otherwise.

    Both are stable across task retries. A random salt, or one that depends on shuffle order, can
    change on retry and drop or duplicate rows. The row index is preferred because millions of
    identical rows can compress into a single partition.
    """
    row_index = _get_file_row_index(df)
    return df.withColumn(
        salt_col, F.spark_partition_id() if row_index is None else row_index
    )


def _get_file_row_index(df: DataFrame) -> Column | None:
    # After `distinct`, the index is nondeterministic: it comes from whichever duplicate was first.
    if "Deduplicate" in df._jdf.queryExecution().analyzed().toString():
        return None
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    (metadata_field,) = df.select(metadata).schema
    return (
        F.zeroifnull(metadata.row_index)
        if "row_index" in metadata_field.dataType.names
        else None
    )
