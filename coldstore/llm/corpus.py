"""Corpus table readers and column expressions shared across operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The only characters treated as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of the documents: doc_id and the 0/1 flags quality and toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: vec_id and embedding."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns` to avoid clashes with temporary columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def pack_other_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text`, an `others` struct of all but `text`, and `extra_columns`."""
    other_columns = [
        _quoted_col(name).alias(f"column_{idx}")
        for idx, name in enumerate(docs.columns)
        if name != "text"
    ]
    return select_id_and_text(
        docs, F.struct(*other_columns).alias("others"), *extra_columns
    )


def unpack_other_columns(
    packed_df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Restore the columns packed by `pack_other_columns(original_df)`.

    `added_columns` are appended and replace any original columns with the same name.
    """
    restored_columns = [
        F.col("text" if name == "text" else f"others.column_{idx}").alias(name)
        for idx, name in enumerate(original_df.columns)
        if name.lower() not in added_columns
    ]
    return packed_df.select(*restored_columns, *added_columns)


def id_hash_bucket(num_buckets: int) -> Column:
    """Bucket `doc_id` by the CRC-32 of its decimal string, so any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark inlines a column expression into the lambda that uses it and re-evaluates it for every
    element. Lambda variables are never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
