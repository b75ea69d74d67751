"""Tests for nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from coldstore.llm.corpus import read_embeddings
from coldstore.llm.dimension_scan import DimensionScan
from coldstore.llm.neighbours import (
    IndexSettings,
    embedding_search,
    find_nearest_neighbours,
)
from tests.llm.rows import with_conflicting_columns
from tests.tables import create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, vectors, query_ids):
    """Validate ranks and scores, then return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(read_embeddings(spark, data_dir).collect())
    vectors = np.array([row.embedding for row in rows])
    neighbours = embedding_search(spark, data_dir).collect()
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 100)) >= 0.93


def test_recall_and_tie_breaking_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    settings = IndexSettings(sample_size=1000, cell_size=50)
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), 10, settings
    ).collect()
    assert compute_recall(neighbours, vectors, range(0, 3000, 50)) >= 0.93
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 150] == list(
        range(0, 30, 3)
    )


def test_scan_prunes_distant_candidates_and_keeps_close_ones():
    scan = DimensionScan.create(128, significance=0.002)
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(4000, 128))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    origin = scan.column_blocks(np.zeros((1, 128)))
    _, unpruned = scan.survivors(
        origin, scan.column_blocks(directions), np.array([1.0])
    )
    assert 0.98 < len(unpruned) / 4000 < 1
    passes_first_block = (scan.column_blocks(3 * directions)[0] ** 2).sum(
        axis=1
    ) <= scan.shares[0]
    assert passes_first_block.mean() < 0.01


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    df = with_conflicting_columns(
        create_df(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 1.0])],
        )
    )
    neighbours = find_nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id > 4"))
    assert sorted(neighbours.collect()) == [
        (1, 1, 2, 2**0.5),
        (1, 2, 3, 2**0.5),
        (1, 3, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = create_df(spark, VECTORS_SCHEMA, rows)
    assert find_nearest_neighbours(df, df).collect() == []
