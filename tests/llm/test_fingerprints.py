"""Tests for closed syncmer extraction and fingerprint similarity between edited texts."""

import pytest
from pyspark.sql import functions as F

from coldstore.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerScheme,
    extract_syncmers,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df


def compute_anchors(spark, text, scheme=SyncmerScheme()):
    return (
        create_documents_df(spark, [(0, text)])
        .select(extract_syncmers(F.col("text"), scheme))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("scheme", "split"),
    [(SyncmerScheme(), str.split), (SyncmerScheme(CHARACTER_PATTERN, k=15, s=5), list)],
)
def test_anchors_match_closed_syncmer_definition(spark, scheme, split):
    text = generate_text(0, 300) + " é😀" + " la" * 30
    k = scheme.k
    s = scheme.s
    symbols = [""] * (k - 1) + split(text) + [""] * (k - 1)
    smers = [(symbols[start : start + s],) for start in range(len(symbols) - s + 1)]
    hashes = create_df(spark, "x array<string>", smers).select(F.hash("x")).collect()
    windows = [
        hashes[start : start + k - s + 1] for start in range(len(symbols) - k + 1)
    ]
    expected = [
        start - k + 1 for start, w in enumerate(windows) if min(w) in (w[0], w[-1])
    ]
    assert [
        anchor.position for anchor in compute_anchors(spark, text, scheme)
    ] == expected


def test_passage_anchors_are_independent_of_surrounding_text(spark):
    passage = generate_text(1, 200)
    standalone = {
        anchor
        for anchor in compute_anchors(spark, passage)
        if 0 <= anchor.position <= 190
    }
    embedded = compute_anchors(
        spark, f"{generate_text(2, 37)}\n{passage} {generate_text(3, 50)}"
    )
    assert standalone == {
        (pos - 37, value) for pos, value in embedded if 37 <= pos <= 227
    }
    assert 30 < len(standalone) < 70


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(4, 600)
    candidates = [
        text,
        f"new {text}",
        f"{generate_text(4, 400)} {generate_text(5, 200)}",
        generate_text(6, 600),
    ]
    similarity = fingerprint_similarity(
        fingerprint(F.lit(text)), fingerprint(F.col("text"))
    )
    scores = dict(
        create_documents_df(spark, enumerate(candidates))
        .select("doc_id", similarity)
        .collect()
    )
    assert (
        scores[0] == 1
        and scores[1] > 0.9
        and 0.4 < scores[2] < 0.6
        and scores[3] < 0.02
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    distinct_pairs = {
        (tuple((row.text or "").split()), row.fingerprint) for row in rows
    }
    assert len(rows) == len(EDGE_CASE_ROWS) and all(row.fingerprint for row in rows)
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({row.fingerprint for row in rows})
    )
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
