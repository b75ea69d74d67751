"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

from random import Random

import numpy as np
import pyarrow as pa

from coldstore.llm.components import connected_components
from coldstore.llm.corpus import read_documents
from coldstore.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_groups,
    near_dedup,
)
from coldstore.llm.sketches import SimilarityConfig
from coldstore.statements import statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.rows import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
    write_documents,
)
from tests.tables import create_df


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(near_dedup(spark, data_dir), statement("near_dedup"), data_dir)


def test_finds_all_duplicates_when_candidate_groups_span_many_blocks(spark, tmp_path):
    rng = Random(0)
    base = words(rng, 120)
    boilerplate = words(rng, 100)
    chain = words(rng, 400)
    variant = apply_random_edits(rng, base, 5)
    texts = [
        apply_random_edits(rng, source, rng.randrange(6))
        for source in [base, variant] * 50
    ]
    texts += [boilerplate + words(rng, rng.randrange(8, 60)) for _ in range(80)]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    # Sharing four of five shingles just meets the threshold. Short texts form a single shingle,
    # and only A-Z are case-folded.
    texts += [list("abcdefgh"), list("abcdefg"), list("pqrstuv"), list("pqrstu")]
    texts += [["Hi", "É"], ["hI\t", "É"], ["hi", "é"], [], []]
    rng.shuffle(texts)
    data_dir = write_documents(tmp_path, map(" ".join, texts))
    docs = read_documents(spark, data_dir).repartition(4)
    groups = find_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4), block_documents=8
    )
    assert_matches_sql(groups, statement("near_dedup"), data_dir)


def test_sketch_filter_accepts_similar_and_rejects_dissimilar_pairs():
    rng, similarity = Random(1), SimilarityConfig()
    original = words(rng, 2000)
    texts = [
        " ".join(apply_random_edits(rng, original, count))
        for count in [0] + [40] * 99 + [400] * 99
    ]
    shingle_sets = list(similarity.shingle_sets(pa.table({"text": texts})))
    sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
    candidate_mask = similarity.plausible(
        sketches, np.array([len(shingles) for shingles in shingle_sets])
    )
    assert candidate_mask[0].tolist() == similarity.linked(shingle_sets)[0].tolist()
    assert candidate_mask[0].sum() == 99


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = Random(2).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)]
    edges += [(999, leaf) for leaf in range(100, 400)]
    roots = connected_components(
        create_df(spark, "doc_id long, root long", edges)
    ).collect()
    star_roots = [(node, 100) for node in [*range(101, 400), 999]]
    assert sorted(roots) == [(node, 0) for node in range(1, 40)] + star_roots


def test_handles_edge_cases_and_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (7, f"{LONG_TEXT} and more"), (8, "")]
        )
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [*(set(EDGE_CASE_ROWS) - {(6, generate_text(3, 60))}), (8, "")]
    assert_same_rows(deduped.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).collect() == []
