"""Tests for passage deduplication against the sliding-window reference SQL and on edge cases."""

from random import Random

import pytest
from pyspark.sql import functions as F

from coldstore.llm.corpus import read_documents
from coldstore.llm.passages import drop_repeated_passages, substring_dedup
from coldstore.statements import statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.rows import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    create_documents_df,
    with_conflicting_columns,
    words,
    write_documents,
)


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        substring_dedup(spark, data_dir), statement("substring_dedup"), data_dir
    )


@pytest.mark.parametrize("block_bytes", [1, 20_000, 10**7])
def test_removes_overlapping_and_periodic_passages_at_any_block_size(
    spark, tmp_path, block_bytes
):
    rng = Random(block_bytes)
    sources = [words(rng, 300), words(rng, 1500), ["la"] * 200, ["ta", "ti", "to"] * 70]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source) - 60)
        return source[start : start + rng.choice([30, 49, 50, 51, 80, 1400])]

    texts = [
        " ".join(
            sample_excerpt() + words(rng, rng.choice([0, 1, 20])) + sample_excerpt()
        )
        for _ in range(150)
    ]
    data_dir = write_documents(tmp_path, texts + texts[:9])
    docs = read_documents(spark, data_dir).repartition(3)
    cleaned = drop_repeated_passages(docs, block_bytes=block_bytes).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
    assert_matches_sql(cleaned, statement("substring_dedup"), data_dir)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta  b\nc y\n\nz a b c\n"),
        (3, "A b c"),
        (4, "p q r p q r"),
    ]
    cleaned = sorted(
        drop_repeated_passages(create_documents_df(spark, rows), window=3).collect()
    )
    assert [row.text for row in cleaned] == [
        "a b c",
        " x\ty\n\nz",
        "A b c",
        "p q r p q r",
    ]
    assert cleaned[1][2:] == (9, 6, [(1, 4), (6, 9)])


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, DUPLICATE_TEXT),
        (7, DUPLICATE_TEXT),
        (8, f"first {LONG_TEXT} last"),
    ]
    cleaned = drop_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    expected = [*EDGE_CASE_ROWS, (7, ""), (7, ""), (8, "first last")]
    assert_same_rows([row[:2] for row in cleaned], expected)
    assert all(row.block == row["a.b"] == "mine" != row.n_words for row in cleaned)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "")]])
def test_handles_input_without_words(spark, rows):
    assert [
        row[:2]
        for row in drop_repeated_passages(create_documents_df(spark, rows)).collect()
    ] == rows
