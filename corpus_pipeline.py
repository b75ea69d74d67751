"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.

See each operator's docstring for edge case handling. In short: the first stage drops null and
empty texts, and the others pass them through; rows with a null ID are never treated as duplicates;
exact duplicate rows count as near duplicates; and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.llm.corpus import (
    read_documents,
    read_labels,
    unpack_other_columns,
    pack_other_columns,
)
from coldstore.llm.lines import drop_repeated_lines
from coldstore.llm.near_duplicates import drop_near_duplicates
from coldstore.llm.packing import pack_documents, build_training_sequences
from coldstore.llm.passages import drop_repeated_passages
from coldstore.llm.quality import drop_low_quality, get_trusted_ids
from coldstore.llm.storage import materialize_parquet
from coldstore.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on the trusted documents."""
    return drop_low_quality(docs, get_trusted_ids(read_labels(spark, sf_dir)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in only one document."""
    return _apply_text_transform(docs, drop_repeated_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the first document that has it."""
    return _apply_text_transform(docs, drop_repeated_passages)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack the chunks into sequences and add a checksum per chunk."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the document text and recompute `n_chars` if present."""
    transformed_docs = unpack_other_columns(transform(pack_other_columns(docs)), docs)
    if "n_chars" not in docs.columns:
        return transformed_docs
    return transformed_docs.withColumn("n_chars", F.length("text").cast("long"))


def main() -> None:
    """Clean a corpus, and write it as training sequences to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir")
    args = parser.parse_args()
    build_training_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
