"""Tests for language identification on held-out texts, related languages and edge cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from coldstore.llm.corpus import read_documents
from coldstore.llm.language import fit_language_model, identify_languages, language_id
from coldstore.llm.samples import SampleLimits, sample_balanced
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages with real language codes. Languages in a family differ by only two syllables.
NORDIC_SYLLABLES = "sk øy fj kv en et gj ar".split()
SYLLABLES_BY_LANGUAGE = {
    "es": [*SYLLABLES, "ñe", "ción"],
    "pt": [*SYLLABLES, "nhe", "ção"],
    "it": [*SYLLABLES, "gli", "zio"],
    "da": [*NORDIC_SYLLABLES, "æg", "hv"],
    "no": [*NORDIC_SYLLABLES, "sj", "kk"],
    "unlisted": "да ни ст во".split(),
}


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        language_id(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert len(rows) == 1000 and rows.score.between(0, 1).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.97


def test_distinguishes_languages_in_same_family(spark):
    langs = list(SYLLABLES_BY_LANGUAGE) * 60
    rows = [
        (n, generate_text(n, 60, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    model = fit_language_model(create_df(spark, LABELLED_DOCS_SCHEMA, rows[:240]))
    assert list(model.within["romance"].classes) == ["es", "it", "pt"]
    assert list(model.family.classes) == ["germanic", "other", "romance"]
    predictions = identify_languages(
        create_df(spark, LABELLED_DOCS_SCHEMA, rows[240:]), model
    ).collect()
    assert sum(row.lang_pred == langs[row.doc_id] for row in predictions) >= 116


@pytest.mark.parametrize(("lang", "predicted"), [("es", "es"), (None, "und")])
def test_handles_edge_cases_with_single_or_null_language(spark, lang, predicted):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (7, "12 + ½ 😀")])
    ).withColumn("lang", F.lit(lang))
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert Counter(row.lang_pred for row in predictions) == Counter(
        [predicted] * 6 + ["und"] * 5
    )
    assert all(row.score == (row.lang_pred != "und") for row in predictions)


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, LABELLED_DOCS_SCHEMA, [])
    assert identify_languages(docs, fit_language_model(docs)).collect() == []


def test_sample_is_balanced_and_respects_document_and_byte_limits(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'ten bytes.' AS text", "id < 150 AS label"
    )
    sample = sample_balanced(docs, docs, SampleLimits(documents=200))
    assert len(sample) == 200 and 80 < sum(sample["label"].to_pylist()) < 120
    assert (
        len(sample_balanced(docs, docs, SampleLimits(documents=200, text_bytes=505)))
        == 50
    )
