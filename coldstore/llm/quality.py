"""Perplexity-based quality filtering with a Kneser-Ney model trained on trusted text.

The model is byte-level, so it needs no tokenizer and has no out-of-vocabulary words in any
language. Texts are split into two folds by hash, one model is trained on each fold's trusted texts,
and every text is scored out of fold. Trusted documents therefore get no advantage, and their
perplexities are a fair baseline for good text in their language.

The model has only a few bytes of context, so one common word repeated many times still scores well.
A low perplexity therefore counts only if most of the text's n-grams are not recent repeats. The
`echo` column holds this repetition rate.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.llm.corpus import (
    select_id_and_text,
    read_documents,
    read_labels,
    unpack_other_columns,
    pack_other_columns,
)
from coldstore.llm.kneser_ney import MODEL_SHIFT, estimate_probabilities
from coldstore.llm.storage import (
    DocumentBlocks,
    materialize_bucketed,
    build_block_table,
    materialize_parquet,
    get_shuffle_partitions,
)
from coldstore.llm.texts import (
    byte_lengths,
    flatten_to_bytes,
    get_parent_indices,
    pack_byte_ngrams,
    slice_batches,
)
from coldstore.operators.joins import join_lookup

BLOCK_BYTES = 32 << 20

# Start- and end-of-text sentinels; neither byte occurs in valid UTF-8.
START, END = b"\xff", b"\xfe"

# An n-gram counts as a repeat if it occurred at most this many bytes earlier in the same text.
REPETITION_WINDOW_BYTES = 32

_FOLD_BIT = 1 << MODEL_SHIFT


@dataclass(frozen=True)
class QualityThreshold:
    """Per-language limits on perplexity and repetition rate.

    The perplexity limit for a text of n bytes is `tolerance + leeway / sqrt(n)` times its
    language's perplexity `quantile`. The quantile is computed over the language's trusted texts, or
    over all its texts if fewer than `min_trusted` are trusted. Used alone, it would always reject
    some good texts, mostly short ones, where a single rare word has a large effect on perplexity.

    The repetition rate may exceed its own quantile by the fraction `echo_room` of the gap between
    that quantile and 1. With `echo_room=1`, only perplexity is checked.
    """

    quantile: float = 0.9
    tolerance: float = 1.1
    leeway: float = 12.0
    min_trusted: int = 5
    echo_room: float = 0.5


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 5,
    threshold: QualityThreshold = QualityThreshold(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `lang`, `trusted`, `perplexity`, `max_perplexity`, `echo`, `kept` per row.

    The model is trained on all documents whose `doc_id` is in `trusted`. Null or empty texts get
    null `perplexity` and `echo` and are rejected. A null language is treated as its own group. With
    no trusted text, all bytes are equally likely and only repetition causes rejection. Duplicate
    rows and rows with a null id are scored normally. Columns other than `doc_id`, `text` and `lang`
    are ignored.
    """
    return _evaluate_quality(docs, trusted, order, threshold, block_bytes).drop(
        "row_hash"
    )


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 5,
    threshold: QualityThreshold = QualityThreshold(),
) -> DataFrame:
    """Return the rows that pass `score_quality`, preserving all their columns."""
    scores = _evaluate_quality(docs, trusted, order, threshold, BLOCK_BYTES)
    rejected = materialize_parquet(
        scores.filter(~F.col("kept")).select("row_hash", "kept").distinct()
    )
    packed = pack_other_columns(docs, _row_hash())
    flagged = join_lookup(packed, rejected, ["row_hash"], "left")
    return unpack_other_columns(flagged.filter(F.col("kept").isNull()), docs)


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return labels.filter(F.col("quality") == 1).select("doc_id")


def _row_hash() -> Column:
    """Build a join key by hashing the scoring inputs, prefixed with the id to avoid collisions."""
    content_hash = F.xxhash64(F.to_json(F.array(F.col("lang").cast("string"))), "text")
    return F.concat_ws(":", "doc_id", content_hash).alias("row_hash")


def _evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int,
    threshold: QualityThreshold,
    block_bytes: int,
) -> DataFrame:
    fold = F.xxhash64("text").bitwiseAND(1).alias("half")
    blocks = DocumentBlocks(
        select_id_and_text(docs, F.col("lang").cast("string"), fold, _row_hash()),
        block_bytes,
    )
    trusted_flags = materialize_parquet(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    metadata = (
        blocks.rows.drop("text", "half")
        .join(trusted_flags, "doc_id", "left")
        .fillna({"trusted": False})
    )
    perplexities = _compute_perplexities(
        blocks, metadata.filter("trusted").select("block", "row"), order
    )
    scored = materialize_parquet(metadata.join(perplexities, ["block", "row"]))
    # Use a non-null join key so documents with a null language still match their threshold.
    scored = scored.withColumn("language", F.to_json(F.array("lang")))
    tolerance_factor = threshold.tolerance + threshold.leeway / F.sqrt("predicted")
    passes_perplexity = F.coalesce(
        F.col("perplexity") <= F.col("max_perplexity"), F.lit(False)
    )
    passes_repetition = 1 - F.col("echo") >= (1 - threshold.echo_room) * (
        1 - F.col("usual_echo")
    )
    metric_cols = ["perplexity", "max_perplexity", "echo"]
    return (
        join_lookup(
            scored,
            materialize_parquet(_compute_language_quantiles(scored, threshold)),
            ["language"],
        )
        .withColumn("max_perplexity", tolerance_factor * F.col("usual_perplexity"))
        .withColumn("kept", passes_perplexity & passes_repetition)
        .select("doc_id", "lang", "trusted", *metric_cols, "kept", "row_hash")
    )


def _compute_perplexities(
    blocks: DocumentBlocks, trusted_rows: DataFrame, order: int
) -> DataFrame:
    """Count n-grams per block, fit a model per fold, and score each block's texts out of fold."""
    schema = "block long, key long, count long"
    ngrams = blocks.each_with(trusted_rows, partial(_count_block_ngrams, order), schema)
    ngrams = materialize_bucketed(
        ngrams.repartition(get_shuffle_partitions(ngrams.sparkSession), "key"), "key"
    )
    other_fold_key = F.col("key").bitwiseXOR(_FOLD_BIT).alias("key")
    totals = ngrams.groupBy("key").agg(F.sum("count").alias("count"))
    both_folds = F.array(
        F.struct("key", "count"), F.struct(other_fold_key, F.lit(0).alias("count"))
    )
    counts = (
        totals.select(F.inline(both_folds))
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    neg_log_prob = (-F.log("probability")).cast("float").alias("surprise")
    model = materialize_parquet(
        estimate_probabilities(counts, order).select(other_fold_key, neg_log_prob)
    )
    return blocks.each_with(
        ngrams.select("block", "key").join(model, "key"),
        partial(_compute_block_perplexities, order),
        "block long, row int, predicted long, perplexity double, echo double",
    )


def _compute_language_quantiles(
    scored: DataFrame, threshold: QualityThreshold
) -> DataFrame:
    def compute_quantile(metric: str) -> Column:
        trusted_values = F.when(F.col("trusted"), F.col(metric))
        quantile = F.when(
            F.count(trusted_values) >= threshold.min_trusted,
            F.percentile_approx(trusted_values, threshold.quantile),
        ).otherwise(F.percentile_approx(metric, threshold.quantile))
        return quantile.alias(f"usual_{metric}")

    return scored.groupBy("language").agg(
        compute_quantile("perplexity"), compute_quantile("echo")
    )


def _extract_ngrams(
    docs: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram keys, plus each predicted byte's key index and document index."""
    data, offsets = flatten_to_bytes(docs["text"], START * (order - 1), END)
    is_predicted = data != START[0]
    doc_indices = get_parent_indices(offsets)[is_predicted]
    keys = pack_byte_ngrams(data, order).view(np.int64)[is_predicted]
    encoded = pa.array(
        keys | (docs["half"].to_numpy() << MODEL_SHIFT)[doc_indices]
    ).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), doc_indices


def _count_block_ngrams(order: int, docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """Return every distinct n-gram in the block with its occurrence count in trusted rows."""
    is_trusted = np.isin(docs["row"].to_numpy(), trusted["row"].to_numpy())
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in slice_batches([docs]):
        batch_keys, codes, doc_indices = _extract_ngrams(batch, order)
        trusted_codes = codes[is_trusted[batch["row"].to_numpy()][doc_indices]]
        keys = np.concatenate([keys, batch_keys])
        counts = np.concatenate(
            [counts, np.bincount(trusted_codes, minlength=len(batch_keys))]
        )
        sort_indices = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
        keys = keys[sort_indices[group_starts]]
        counts = np.add.reduceat(counts[sort_indices], group_starts)
    return build_block_table(docs, key=keys, count=counts)


def _compute_block_perplexities(
    order: int, docs: pa.Table, model: pa.Table
) -> pa.Table:
    model = model.sort_by("key")
    perplexities = []
    repetition_rates = []
    model_keys = model["key"].to_numpy()
    neg_log_probs = model["surprise"].to_numpy()
    for batch in slice_batches([docs]):
        keys, codes, doc_indices = _extract_ngrams(batch, order)
        total_nll = np.bincount(
            doc_indices, neg_log_probs[model_keys.searchsorted(keys)][codes]
        )
        n_predicted = np.bincount(doc_indices)
        perplexities.append(
            pa.array(np.exp(total_nll / n_predicted), mask=n_predicted == 1)
        )
        is_repeat = _flag_recent_repeats(doc_indices * len(keys) + codes)
        n_repeats = np.bincount(doc_indices[is_repeat], minlength=len(batch))
        repetition_rates.append(
            pa.array(n_repeats / n_predicted, mask=n_predicted == 1)
        )
    return build_block_table(
        docs,
        row=docs["row"],
        predicted=byte_lengths(docs["text"]) + len(END),
        perplexity=pa.concat_arrays(perplexities),
        echo=np.concatenate(repetition_rates),
    )


def _flag_recent_repeats(values: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(values), bool)
    for lag in range(1, REPETITION_WINDOW_BYTES + 1):
        is_repeat[lag:] |= values[lag:] == values[:-lag]
    return is_repeat


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, training on those labelled as good."""
    return score_quality(
        read_documents(spark, data_dir), get_trusted_ids(read_labels(spark, data_dir))
    )
