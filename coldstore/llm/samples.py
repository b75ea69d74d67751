"""Size-limited samples of labelled documents for training the small classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstore.llm.corpus import select_id_and_text
from coldstore.llm.storage import materialize_parquet
from coldstore.operators.joins import join_lookup


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a classifier's training sample."""

    documents: int = 4000
    text_bytes: int = 32 << 20


def sample_balanced(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Sample full texts with their `label`, roughly balanced across classes with enough rows.

    `labels` has `doc_id` and `label` columns; rows with a null in either are ignored. If an id has
    several labels or texts, the maximum is used. Sampling depends only on the ids, so it is
    deterministic.
    """
    doc_labels = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    doc_labels = materialize_parquet(doc_labels.agg(F.max("label").alias("label")))
    label_counts = materialize_parquet(
        doc_labels.groupBy("label").agg(F.count("*").alias("size"))
    )
    sort_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * F.col("size")
    ).alias("turn")
    ranked = join_lookup(doc_labels, label_counts, ["label"]).select(
        "doc_id", "label", sort_key
    )
    sampled_ids = F.broadcast(ranked.orderBy("turn", "doc_id").limit(limits.documents))
    texts = select_id_and_text(docs).filter(
        F.octet_length("text").between(1, limits.text_bytes)
    )
    sampled_docs = texts.join(sampled_ids, "doc_id")
    sample = materialize_parquet(
        sampled_docs.groupBy("turn", "doc_id", "label").agg(F.max("text").alias("text"))
    )
    text_sizes = (
        sample.select("turn", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("turn")
    )
    is_within_limit = (
        np.cumsum(text_sizes["bytes"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    )
    max_sort_key = float(text_sizes["turn"].to_numpy()[is_within_limit].max(initial=-1))
    capped_sample = sample.filter(F.col("turn") <= max_sort_key).toArrow()
    return capped_sample.sort_by("doc_id").select(["text", "label"])
