"""Toxicity scoring with a recurrent network over sliding windows of text.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so the model
generalizes to unseen inflections of an insult. Window scores are max-pooled per text, so one
abusive paragraph is not diluted by a long, otherwise clean document.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.llm.corpus import (
    select_id_and_text,
    id_hash_bucket,
    read_documents,
    read_labels,
)
from coldstore.llm.lexicon import Lexicon, extract_normalized_words
from coldstore.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from coldstore.llm.samples import SampleLimits, sample_balanced
from coldstore.llm.texts import (
    TextArray,
    Words,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    slice_batches,
)
from coldstore.llm.workers import Batches, map_batches

WINDOW_WORDS = 32
STRIDE_WORDS = 24
TOXICITY_THRESHOLD = 0.7

EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

TRAINING_STEPS = 200
BATCH_SIZE_PER_LABEL = 16
LEARNING_RATE = 0.02

# Probability that a text with no toxic window is labeled toxic. Modeling this noise keeps the
# network from associating harmless words with toxicity.
LABEL_NOISE = 0.1

_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and network weights. `weights` is None if the training data was insufficient."""

    lexicon: Lexicon
    weights: Weights | None

    def score(self, texts: TextArray) -> np.ndarray:
        """Return the maximum toxicity probability across each text's windows."""
        scores = np.zeros(len(texts))
        if self.weights is not None:
            windows = _SlidingWindows(extract_normalized_words(texts), self.lexicon)
            logits = windows.logits(self.weights, np.arange(windows.bounds[-1]))
            np.maximum.at(
                scores,
                get_parent_indices(windows.bounds),
                sigmoid(logits.astype(float)),
            )
        return scores


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on a sample, capped by `limits`, of the documents whose `toxic` label is 0 or 1.

    Labels are document-level, so each step trains on a text's current highest-scoring window.
    Unless both classes have a text with at least one word, the model scores every text as 0.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").alias("label")
    )
    sample = sample_balanced(docs, valid_labels, limits)
    return _train_model(
        extract_normalized_words(sample["text"]),
        np.array(sample["label"].to_pylist(), int),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a document-level toxicity `score` in [0, 1] for each row.

    Null texts and texts with no words score 0. Duplicate rows and rows with a null id are scored
    normally. Other columns are ignored. No shuffle is needed; the broadcast model is under 1 MB.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        select_id_and_text(docs),
        partial(_score_batches, broadcast_model),
        "doc_id long, score double",
    )


def _score_batches(model: Broadcast, batches: Batches) -> Batches:
    for docs in slice_batches(batches):
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "score": model.value.score(docs["text"])}
        )


class _SlidingWindows:
    """Overlapping word windows over a batch of texts. `bounds` holds per-text window offsets."""

    def __init__(self, words: Words, lexicon: Lexicon):
        self._codes = words.codes
        self._entries = lexicon.look_up(words.vocabulary)
        lengths = np.diff(words.bounds)
        counts = -(-np.maximum(lengths - WINDOW_WORDS, 0) // STRIDE_WORDS) + (
            lengths > 0
        )
        self.bounds = lengths_to_offsets(counts)
        text_ids = get_parent_indices(self.bounds)
        self._starts = words.bounds[text_ids] + STRIDE_WORDS * concat_ranges(
            np.zeros_like(counts), counts
        )
        self._text_ends = words.bounds[text_ids + 1]

    def logits(self, weights: Weights, indices: np.ndarray) -> np.ndarray:
        """Return the logits of the windows at `indices`."""
        batches = np.split(
            indices, range(_WINDOW_BATCH_SIZE, len(indices), _WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [self._run(weights, batch)[0].logits for batch in batches]
        )

    def gradients(
        self, weights: Weights, indices: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the windows at `indices`."""
        forward_pass, lookups = self._run(weights, indices, training=True)
        probs = sigmoid(forward_pass.logits)
        posteriors = probs / (probs + LABEL_NOISE * (1 - probs))
        d_logits = (probs - labels * posteriors) / len(labels)
        gradients, d_inputs = forward_pass.backward(d_logits.astype(np.float32))
        d_tables = np.split(d_inputs.reshape(-1, 2 * EMBEDDING_SIZE), 2, axis=1)
        for (table, (positions, rows)), d_embeddings in zip(
            lookups.items(), d_tables, strict=True
        ):
            gradients[table] = np.zeros_like(weights[table])
            np.add.at(gradients[table], rows, d_embeddings[positions])
        return gradients

    def _run(
        self, weights: Weights, indices: np.ndarray, training: bool = False
    ) -> tuple[ForwardPass, dict]:
        """Return the forward pass and each embedding table's lookups as (input positions, rows)."""
        positions = self._starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        codes = self._codes[np.minimum(positions, len(self._codes) - 1)].ravel()
        inputs = np.zeros((len(codes), 2, EMBEDDING_SIZE), np.float32)
        lookups = {}
        for table_index, (table, (entries, offsets)) in enumerate(
            self._entries.items()
        ):
            counts = offsets[codes + 1] - offsets[codes]
            matched = np.flatnonzero(counts)
            rows = entries[concat_ranges(offsets[codes[matched]], counts[matched])]
            starts = lengths_to_offsets(counts[matched])[:-1]
            inputs[matched, table_index] = np.add.reduceat(weights[table][rows], starts)
            lookups[table] = np.repeat(matched, counts[matched]), rows
        inputs = inputs.reshape(*positions.shape, 2 * EMBEDDING_SIZE)
        return (
            ForwardPass(
                weights, inputs, positions < self._text_ends[indices], training
            ),
            lookups,
        )


def _train_model(words: Words, labels: np.ndarray) -> ToxicityModel:
    lexicon = Lexicon.fit(words, labels)
    rng = np.random.default_rng(0)
    windows = _SlidingWindows(words, lexicon)
    counts = np.diff(windows.bounds)
    ids_by_label = [
        np.flatnonzero((labels == label) & (counts > 0)) for label in (0, 1)
    ]
    if not all(map(len, ids_by_label)):
        return ToxicityModel(lexicon, None)
    weights = init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    weights["words"] = _init_embeddings(lexicon.word_odds, rng)
    weights["grams"] = _init_embeddings(lexicon.gram_odds, rng)
    optimizer = Adam(weights)
    for step in range(TRAINING_STEPS):
        text_ids = np.concatenate(
            [rng.choice(ids, BATCH_SIZE_PER_LABEL) for ids in ids_by_label]
        )
        window_indices = concat_ranges(windows.bounds[text_ids], counts[text_ids])
        logits, offsets = windows.logits(weights, window_indices), lengths_to_offsets(
            counts[text_ids]
        )
        max_indices = [
            start + logits[start:end].argmax() for start, end in pairwise(offsets)
        ]
        gradients = windows.gradients(
            weights, window_indices[max_indices], labels[text_ids]
        )
        optimizer.step(gradients, LEARNING_RATE * (1 - step / TRAINING_STEPS))
    return ToxicityModel(lexicon, weights)


def _init_embeddings(log_odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Initialize with small Gaussian noise, using scaled log-odds to warm-start dimension 0."""
    embeddings = rng.normal(0, 0.05, (len(log_odds), EMBEDDING_SIZE))
    embeddings[:, 0] = log_odds / 4
    return embeddings.astype(np.float32)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the `held_out` third."""
    docs = read_documents(spark, data_dir)
    held_out = id_hash_bucket(3) == 1
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
