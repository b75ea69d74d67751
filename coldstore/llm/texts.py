"""Vectorized processing of text batches within a task.

A ragged array is stored as flat values plus offsets: list i is `values[offsets[i]:offsets[i+1]]`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TextArray = pa.Array | pa.ChunkedArray
ArrowData = pa.RecordBatch | pa.Table

# Target slice size. Limits memory use, as intermediate arrays take tens of bytes per byte of text.
SLICE_BYTES = 1 << 20

# The 64-bit golden ratio constant: an odd hash multiplier with well-distributed powers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def byte_lengths(texts: TextArray) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[ArrowData], row_overhead: int = 256
) -> Iterator[ArrowData]:
    """Yield slices of about SLICE_BYTES, counting `text` and `row_overhead`. Rows are not split."""
    for batch in batches:
        slice_ids = (
            lengths_to_offsets(byte_lengths(batch["text"]) + row_overhead)[:-1]
            // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(
    texts: TextArray, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with `before` and `after`; return bytes and offsets. Nulls count as empty."""
    padded = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    if isinstance(padded, pa.ChunkedArray):
        padded = padded.combine_chunks()
    offsets = lengths_to_offsets(byte_lengths(padded))
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` indexes `vocabulary`; `bounds` holds per-text offsets."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def between_whitespace(cls, texts: TextArray) -> "Words":
        """Tokenize texts on ASCII whitespace (space and control characters 9 to 13)."""
        return cls.spaced(*flatten_to_bytes(texts, after=b" "))

    @classmethod
    def spaced(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Tokenize a byte buffer on ASCII whitespace. Every text must end with whitespace."""
        starts, ends, in_word = find_word_boundaries(data)
        words = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            words.indices.to_numpy(),
            words.dictionary,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_word_end: np.ndarray
    ) -> "Words":
        """Tokenize without dropping bytes. `is_word_end[i]` marks a word ending at `data[i]`."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(is_word_end) + 1] = is_word_end
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, offsets).dictionary_encode()
        return cls(
            words.indices.to_numpy(),
            words.dictionary,
            np.searchsorted(offsets, text_offsets),
        )

    def gram_starts(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's `size`-word n-grams, and per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def gram_hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word n-gram, in time independent of its length."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(len(hashes), inverse))[starts]
        polynomial = (
            prefix_sums[starts + sizes] - prefix_sums[starts]
        ) * inverse_powers
        return ((polynomial ^ (polynomial >> np.uint64(32))) * GOLDEN_RATIO_64).view(
            np.int64
        )


def find_word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of whitespace-delimited words, and a mask of word bytes."""
    in_word = (data != 32) & ((data < 9) | (data > 13))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2], in_word


def unify_vocabularies(chunks: list[Words]) -> list[Words]:
    """Re-encode each chunk against the union of all chunks' vocabularies."""
    union = pa.concat_arrays([chunk.vocabulary for chunk in chunks]).dictionary_encode()
    code_mapping = union.indices.to_numpy()
    offsets = lengths_to_offsets([len(chunk.vocabulary) for chunk in chunks])
    return [
        Words(code_mapping[offset:][chunk.codes], union.dictionary, chunk.bounds)
        for chunk, offset in zip(chunks, offsets, strict=False)
    ]


def expand_words_to_tokens(
    words: Words, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text offsets, given the token `ids` of each vocabulary word."""
    lengths = np.diff(offsets)[words.codes]
    return (
        ids[concat_ranges(offsets[words.codes], lengths)],
        lengths_to_offsets(lengths)[words.bounds],
    )


def pack_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Pack the `size` bytes (at most 8) ending at each position into a big-endian integer."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    windows = np.ndarray(len(data), ">u8", padded, offset=1, strides=(1,))
    return windows & np.uint64((1 << 8 * size) - 1)
