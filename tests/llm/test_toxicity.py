"""Tests for the toxicity RNN: gradients, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pytest

from coldstore.llm.corpus import read_labels
from coldstore.llm.recurrent import ForwardPass, init_weights
from coldstore.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.rows import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from tests.tables import create_df

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model whose toxic examples contain the made-up insult "grufz" plus random suffixes."""
    rng, rows = Random(0), []
    for doc_id in range(120):
        tokens = words(rng, 80) + [
            f"grufz{suffix}" for suffix in words(rng, 3 * (doc_id % 2))
        ]
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (0, None),
        (None, 1),
        (1, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, rows)),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: array.astype(float) for name, array in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]
    d_logits = rng.normal(size=3)
    gradients, d_inputs = ForwardPass(weights, inputs, mask, training=True).backward(
        d_logits
    )
    base_logits = ForwardPass(weights, inputs, mask).logits
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            delta = (ForwardPass(weights, inputs, mask).logits - base_logits) @ d_logits
            values[index] -= 1e-6
            assert delta / 1e-6 == pytest.approx(gradient[index], abs=1e-5)


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = toxicity_scores(spark, data_dir).where("held_out")
    rows = scores.join(read_labels(spark, data_dir), "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.9
    assert rows.predicted[rows.toxic == 0].mean() < 0.02


def test_detects_unseen_word_forms_at_end_of_long_text(spark, model):
    rows = [(0, LONG_TEXT), (1, f"{LONG_TEXT} GRUFZY, grufzoid!")]
    clean, toxic = sorted(
        score_toxicity(create_documents_df(spark, rows), model).collect()
    )
    assert clean.score < 0.3 and toxic.score >= TOXICITY_THRESHOLD


def test_scores_every_edge_case_row(spark, model):
    scores = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < TOXICITY_THRESHOLD for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {0}
    assert score_toxicity(create_documents_df(spark, [(1, None)]), model).collect() == [
        (1, 0)
    ]


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], []),
        (EDGE_CASE_ROWS, [(5, 1)]),
        (EDGE_CASE_ROWS, [(3, 1), (5, 0)]),
        ([(1, "a")], [(1, 0)]),
    ],
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows, labels):
    docs = create_documents_df(spark, rows)
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert [row.score for row in scores] == [0] * len(rows)
