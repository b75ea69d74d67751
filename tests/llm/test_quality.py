"""Tests for Kneser-Ney perplexity against a recursive reference model, and quality filtering."""

from collections import Counter, defaultdict
from math import exp, log

import pytest
from pyspark.sql import functions as F

from coldstore.llm.corpus import read_labels
from coldstore.llm.kneser_ney import FALLBACK_DISCOUNTS, discounts
from coldstore.llm.quality import (
    REPETITION_WINDOW_BYTES,
    END,
    START,
    QualityThreshold,
    drop_low_quality,
    quality_scores,
    score_quality,
)
from tests.compare import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df


def extract_ngrams(text, order):
    padded = START * (order - 1) + text.encode() + END
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        self.after, self.discounts = defaultdict(dict), {}
        for size in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[size] = (
                0,
                *discounts([counts_of_counts[freq] for freq in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.after[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = counts.get(ngram, 0)
        backoff_mass = sum(discount[min(freq, 3)] for freq in counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([9, 0, 1, 1]) == discounts([100, 1, 50, 1]) == FALLBACK_DISCOUNTS


def test_perplexity_uses_model_trained_on_trusted_docs_from_other_fold(spark):
    docs = create_documents_df(
        spark, [(n, f"{generate_text(n, 30)} é{n}") for n in range(60)]
    )
    trusted = docs.where("doc_id < 40")
    docs = docs.withColumn("lang", F.lit("xx"))
    rows = docs.withColumn("half", F.xxhash64("text").bitwiseAND(1)).collect()
    models = [
        ReferenceNgramModel(
            [row.text for row in rows if row.doc_id < 40 and row.half != fold], 4
        )
        for fold in (0, 1)
    ]
    assert sum(
        models[0].probability(b"ba " + bytes([b])) for b in range(256)
    ) == pytest.approx(1)

    def compute_perplexity(row):
        log_probs = [
            log(models[row.half].probability(ngram))
            for ngram in extract_ngrams(row.text, 4)
        ]
        return exp(-sum(log_probs) / len(log_probs))

    scored = score_quality(docs, trusted, order=4, block_bytes=2000).select(
        "doc_id", "perplexity"
    )
    expected = {row.doc_id: compute_perplexity(row) for row in rows}
    assert dict(scored.collect()) == pytest.approx(expected, rel=1e-5)


def test_separates_high_and_low_quality_docs_in_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        quality_scores(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert rows.kept[rows.quality == 1].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.03


def test_threshold_is_computed_per_language(spark):
    rows = [(n, "xx", generate_text(n, 200)[:599]) for n in range(20)]
    rows += [
        (n, "yy", generate_text(n, 200, ["zu", "po"])[:599]) for n in range(20, 40)
    ]
    docs = create_df(spark, "doc_id long, lang string, text string", rows)
    threshold = QualityThreshold(quantile=0.5, tolerance=1, leeway=0)
    counts_by_lang = (
        score_quality(docs, docs, threshold=threshold)
        .where("kept")
        .groupBy("lang")
        .count()
    )
    assert dict(counts_by_lang.collect()) == {"xx": 10, "yy": 10}


def test_rejects_repetitive_text_despite_low_perplexity(spark):
    # The last two texts are intentionally repetitive.
    texts = [
        *(generate_text(n, 100) for n in range(40)),
        "lolo " * 200,
        "bako nera lima " * 60,
    ]
    docs = create_documents_df(spark, enumerate(texts)).withColumn("lang", F.lit("xx"))
    rows = sorted(score_quality(docs, docs.where("doc_id < 40")).collect())

    def compute_repetition_ratio(text):
        ngrams = extract_ngrams(text, 5)
        is_repeat = [
            ngram in ngrams[max(n - REPETITION_WINDOW_BYTES, 0) : n]
            for n, ngram in enumerate(ngrams)
        ]
        return sum(is_repeat) / len(is_repeat)

    assert [row.echo for row in rows] == pytest.approx(
        [compute_repetition_ratio(text) for text in texts]
    )
    assert all(row.perplexity <= row.max_perplexity for row in rows)
    assert [row.doc_id for row in rows if not row.kept] == [40, 41]


def test_handles_edge_cases_null_languages_and_corrupted_text(spark):
    # The last text is intentionally corrupted.
    clean_rows = [(n, generate_text(n, 100)) for n in range(10, 50)]
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *clean_rows, (None, "QX$$ ZZ## 0101 " * 9)]
    )
    docs = with_conflicting_columns(docs).withColumn(
        "lang", F.when(F.col("doc_id") > 30, "xx")
    )
    trusted = create_df(spark, "doc_id long", zip([*range(10, 50), 10, 1, None]))
    filtered = drop_low_quality(docs, trusted)
    assert filtered.columns == docs.columns
    expected = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()] + clean_rows
    assert_same_rows(filtered.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, "###")]])
def test_keeps_all_rows_when_trusted_set_is_empty(spark, rows):
    docs = create_documents_df(spark, rows).withColumn("lang", F.lit(None))
    assert [row.kept for row in score_quality(docs, docs.limit(0)).collect()] == [
        True
    ] * len(rows)
