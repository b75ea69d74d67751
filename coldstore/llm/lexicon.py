"""Word and character n-gram vocabularies for a small network's embedding tables."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldstore.llm.texts import (
    TextArray,
    Words,
    lengths_to_offsets,
    flatten_to_bytes,
    get_parent_indices,
    pack_byte_ngrams,
)

# Sizes in bytes, including the word boundary markers.
NGRAM_SIZES = (4, 5, 6, 8)

MAX_SELECTED_FEATURES = 2048
COMMON_WORDS = 256

# Lookup table that maps non-alphanumeric ASCII characters to spaces.
_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def extract_normalized_words(texts: TextArray) -> Words:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts), after=b" ")
    return Words.spaced(_SEPARATOR_TO_SPACE[data], offsets)


@dataclass(frozen=True)
class Lexicon:
    """Selected words and n-grams, each with its log-odds of label 1 in the training data.

    Only features significantly associated with the label are selected, plus the most frequent words
    for context. Including thousands of rare features would make the network overfit a small
    sample.
    """

    words: pa.Array
    word_odds: np.ndarray
    grams: pa.Array
    gram_odds: np.ndarray

    @classmethod
    def fit(cls, words: Words, labels: np.ndarray) -> "Lexicon":
        """Select features from tokenized texts and their binary (0 or 1) labels."""
        vocab_size = len(words.vocabulary)
        occurrences = pc.unique(
            get_parent_indices(words.bounds) * vocab_size + words.codes
        )
        text_ids, word_ids = np.divmod(occurrences.to_numpy(), vocab_size)
        word_counts = [
            np.bincount(word_ids[labels[text_ids] == label], minlength=vocab_size)
            for label in (0, 1)
        ]
        ngram_word_ids, ngrams = _extract_char_ngrams(words.vocabulary)
        ngrams = pa.array(ngrams).dictionary_encode()
        ngram_counts = [
            np.bincount(ngrams.indices, counts[ngram_word_ids])
            for counts in word_counts
        ]
        significant_words, word_log_odds = _select_features(np.array(word_counts))
        significant_ngrams, ngram_log_odds = _select_features(np.array(ngram_counts))
        common_words = np.argsort(-sum(word_counts), kind="stable")[:COMMON_WORDS]
        selected_words = np.union1d(significant_words, common_words)
        return cls(
            words.vocabulary.take(selected_words),
            word_log_odds[selected_words],
            ngrams.dictionary.take(significant_ngrams),
            ngram_log_odds[significant_ngrams],
        )

    def look_up(self, vocabulary: pa.Array) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the matching lexicon indices and per-word offsets for `words` and `grams`."""
        word_ids, ngrams = _extract_char_ngrams(vocabulary)
        return {
            "words": _entries(
                np.arange(len(vocabulary)), vocabulary, self.words, len(vocabulary)
            ),
            "grams": _entries(word_ids, pa.array(ngrams), self.grams, len(vocabulary)),
        }


def _extract_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and packed integer value of every n-gram in the vocabulary."""
    data, offsets = flatten_to_bytes(vocabulary, b"<", b">")
    word_ids = get_parent_indices(offsets)
    packed = pack_byte_ngrams(data, max(NGRAM_SIZES))
    prefix_lengths = np.arange(1, len(data) + 1) - offsets[word_ids]
    ngram_word_ids = [word_ids[prefix_lengths >= size] for size in NGRAM_SIZES]
    ngrams = [
        packed[prefix_lengths >= size] & np.uint64((1 << 8 * size) - 1)
        for size in NGRAM_SIZES
    ]
    return np.concatenate(ngram_word_ids), np.concatenate(ngrams)


def _entries(
    word_ids: np.ndarray, keys: pa.Array, known_keys: pa.Array, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = pc.index_in(keys, known_keys).fill_null(-1).to_numpy()
    word_ids = word_ids[indices >= 0]
    indices = indices[indices >= 0]
    sort_order = np.argsort(word_ids, kind="stable")
    return indices[sort_order], lengths_to_offsets(
        np.bincount(word_ids, minlength=num_words)
    )


def _select_features(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top features that pass a G-test, and log-odds for all features.

    `counts` is indexed by label, then feature. The threshold is about 2 ln n, the largest statistic
    expected from n features that are independent of the label.
    """
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = priors * counts.sum(axis=0)
    statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    top_features = np.argsort(-statistic, kind="stable")[:MAX_SELECTED_FEATURES]
    log_rates = np.log((counts + 2 * priors) / priors)
    return (
        top_features[statistic[top_features] >= 2 * np.log(counts.shape[1] + 1)],
        log_rates[1] - log_rates[0],
    )
