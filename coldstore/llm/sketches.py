"""Pairwise Jaccard similarity for a few hundred shingle sets or their bottom-k sketches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow.compute as pc

from coldstore.llm.texts import ArrowData, Words, slice_batches

# Probability that the sketch filter misses a pair exactly at the similarity threshold. It drops
# steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-5

# Number of posting lists processed per matrix multiplication.
_POSTING_LISTS_PER_CHUNK = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and sketch size for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64

    @property
    def least_estimate(self) -> float:
        """The minimum estimated Jaccard similarity for a candidate pair."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        cdf = 0.0
        for matches in range(size):
            cdf += (
                comb(size, matches)
                * threshold**matches
                * (1 - threshold) ** (size - matches)
            )
            if cdf > FALSE_NEGATIVE_RATE:
                return matches / size
        return 1.0

    def shingle_sets(self, docs: ArrowData) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        for batch in slice_batches([docs]):
            words = Words.between_whitespace(pc.ascii_lower(batch["text"]))
            sizes = np.clip(np.diff(words.bounds), 1, self.shingle_words)
            starts, offsets = words.gram_starts(sizes)
            hashes = words.gram_hashes(starts, np.repeat(sizes, np.diff(offsets)))
            for start, end in pairwise(offsets.tolist()):
                shingles = np.sort(hashes[start:end])
                yield np.append(
                    shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]
                )

    def plausible(
        self, sketches: list[np.ndarray], set_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of candidate pairs, based on set size and estimated similarity.

        Up to the smaller of their maximum hashes, two sketches contain both sets in full. That
        range is a uniform sample of the union, so the fraction of it present in both sketches
        estimates the Jaccard similarity.
        """
        cutoffs = [
            sketch[-1] if size > len(sketch) else np.iinfo(np.int64).max
            for sketch, size in zip(sketches, set_sizes, strict=True)
        ]
        cutoffs = np.array(cutoffs, np.int64)
        num_sampled = np.array(
            [sketch.searchsorted(cutoffs, "right") for sketch in sketches]
        )
        overlap = count_pairwise_intersections(sketches)
        min_sizes = np.minimum.outer(set_sizes, set_sizes)
        size_mask = 100 * min_sizes >= self.min_percent * np.maximum.outer(
            set_sizes, set_sizes
        )
        similarity_mask = overlap >= self.least_estimate * (
            num_sampled + num_sampled.T - overlap
        )
        return size_mask & similarity_mask & (overlap > 0)

    def linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of pairs whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(members) for members in sets])
        overlap = count_pairwise_intersections(sets)
        return 100 * overlap >= self.min_percent * (
            np.add.outer(sizes, sizes) - overlap
        )


def count_pairwise_intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes using an inverted index. The diagonal is zero."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    values = values[order]
    is_repeat = np.append(False, values[1:] == values[:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    set_ids = set_ids[is_shared]
    list_ids = np.cumsum(~is_repeat[is_shared]) - 1
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, list_ids.max(initial=-1) + 1, _POSTING_LISTS_PER_CHUNK):
        chunk = slice(*list_ids.searchsorted([start, start + _POSTING_LISTS_PER_CHUNK]))
        incidence = np.zeros((len(sets), list_ids[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], list_ids[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, 0)
    return overlap


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small adjacency matrix with the lowest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
