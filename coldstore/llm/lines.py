"""Remove boilerplate lines, such as menus and notices, that repeat across documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.llm.corpus import (
    WHITESPACE,
    let,
    read_documents,
    unpack_other_columns,
    pack_other_columns,
)
from coldstore.llm.storage import materialize_parquet
from coldstore.operators.joins import join_lookup

# Rows with the same id may have different texts, so line positions are keyed by id and text hash.
_ROW_KEY = ["doc_id", "text_hash"]

# Two hashes form a 128-bit key, making collisions negligible even with a trillion lines.
_LINE_KEY = ["hash_a", "hash_b"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove lines from `text` that appear in at least `min_documents` documents.

    Texts are split on line feeds. Lines are compared after trimming whitespace and lowercasing
    ASCII letters; lines shorter than `min_chars` are always kept. Of the documents containing a
    repeated line, the one with the largest `doc_id` keeps all its occurrences.

    All rows are returned with `n_lines` (before removal) and `n_dropped` added, replacing existing
    columns with those names. A null or empty text counts as one empty line and is unchanged. Rows
    with the same id count as one document, and each is cleaned. Rows with a null id are not counted
    and pass through unchanged.

    Finding repeated lines shuffles only hashes and positions. The positions to drop are joined to
    the texts once, by document, and each text is rebuilt within its row.
    """
    rows = pack_other_columns(docs).withColumn("text_hash", F.xxhash64("text"))
    lines = materialize_parquet(_hash_lines(rows, min_chars))
    repeated_lines = materialize_parquet(
        lines.groupBy(_LINE_KEY)
        .agg(
            F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
        )
        .filter(F.col("holders") >= min_documents)
        .drop("holders")
    )
    positions_to_drop = (
        join_lookup(lines, repeated_lines, _LINE_KEY)
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(_ROW_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    dropped = F.col("dropped")
    cleaned = rows.join(positions_to_drop, _ROW_KEY, "left").select(
        "others",
        F.when(dropped.isNull(), F.col("text"))
        .otherwise(_remove_lines(dropped))
        .alias("text"),
        F.size(_split_lines()).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return unpack_other_columns(cleaned, docs, "n_lines", "n_dropped")


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    line = F.btrim("line", F.lit(WHITESPACE))
    return (
        rows.filter(F.col("doc_id").isNotNull())
        .select(*_ROW_KEY, F.posexplode(_split_lines()).alias("position", "line"))
        .filter(F.length(line) >= min_chars)
        .select(*_ROW_KEY, "position", _ascii_lower(line).alias("key"))
        .select(
            *_ROW_KEY,
            "position",
            F.xxhash64("key").alias("hash_a"),
            F.xxhash64(F.lit(1), "key").alias("hash_b"),
        )
    )


def _ascii_lower(line: Column) -> Column:
    # `lower` is much faster than `translate`, but also changes non-ASCII letters such as U+00C9.
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def _remove_lines(dropped_positions: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return let(_split_lines(), rebuild_text)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its cleaned text."""
    cleaned = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
