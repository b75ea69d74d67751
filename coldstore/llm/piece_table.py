"""A SentencePiece BPE vocabulary as a table of pieces scored for the Viterbi algorithm.

BPE repeatedly applies the best-ranked available merge. Among all segmentations of a word, it
therefore picks the one whose merges, sorted by rank and position, are lexicographically smallest.
A piece's score is thus the list of merges that form it. Scores are combined by merging the lists
and compared using Spark's array ordering. With a plain sum of ranks, Viterbi would produce
different segmentations than the model expects.

Each merge is packed into one integer, with its rank in the bits above its byte position. Merging
the bytes of a character has top priority, so byte fallback applies only to characters that are not
in the vocabulary.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from heapq import heappop, heappush
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from coldstore.llm.texts import byte_lengths, flatten_to_bytes

SPACE_MARK = "▁"

RANK_SHIFT = 40
POSITION_SHIFT = 24


@dataclass(frozen=True)
class SplitRules:
    """Rules for splitting a text into words without changing its token ids.

    `separable`, indexed by a byte pair as a 16-bit integer, flags pairs that no piece spans. A
    single byte says little about a multibyte character, so `joinable` lists the character pairs
    involving one that do occur in a piece.

    In a byte run with no such split point, the splits depend on the piece `ranks`. Later bytes can
    only affect a split through a chain of pieces of increasing rank, so `reach` bytes of lookahead
    are enough.
    """

    separable: np.ndarray
    joinable: pa.Array
    ranks: dict[bytes, int]
    reach: int

    def between(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs in valid UTF-8 that no piece can span."""
        is_split = self.separable[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        positions, pairs = _find_multibyte_pairs(data)
        is_split[positions] = ~pc.is_in(pairs, self.joinable).to_numpy(
            zero_copy_only=False
        )
        return is_split

    def within(self, data: bytes, max_length: int) -> Iterator[int]:
        """Yield the fewest offsets that split `data` into chunks of at most `max_length` bytes."""
        start, ends = 0, [0]
        while len(data) - start > max_length:
            if ends[-1] < min(start + max_length + self.reach, len(data)):
                lookahead = data[start : start + max_length + 2 * self.reach].decode(
                    errors="ignore"
                )
                ends = [
                    start + end
                    for end in _apply_bpe_merges(lookahead.encode(), self.ranks)[1]
                ]
            start = ends[bisect_right(ends, start + max_length) - 1]
            yield start


@dataclass(frozen=True)
class PieceTable:
    """Vocabulary rows: `id`, `piece` (bytes, plain spaces) and `merges` (null if never emitted)."""

    rows: pa.Table
    ranks: dict[bytes, int]

    def longest_piece(self) -> int:
        """Return the length of the longest piece in bytes."""
        return int(byte_lengths(self.rows["piece"]).max())

    def seams(self) -> SplitRules:
        """Build the pre-tokenization split rules for this vocabulary."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        data, _ = flatten_to_bytes(self.rows["piece"], after=b"\xff")
        separable[data[:-1], data[1:]] = False
        _, pairs = _find_multibyte_pairs(
            np.frombuffer(b"\xff".join(self.ranks), np.uint8)
        )
        return SplitRules(separable.ravel(), pc.unique(pairs), self.ranks, len(data))


@cache
def load_piece_table(model_path: str) -> PieceTable:
    """Load a BPE model, which must use byte fallback, a prefix space and no normalization."""
    model = SentencePieceProcessor(model_file=model_path)
    probe = " ﬁ  A\n"
    is_lossless = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    if not (is_lossless and model.is_byte(model.piece_to_id("<0x00>"))):
        raise ValueError(f"{model_path} is not a lossless model with byte fallback")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_pieces = {
        piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    _, ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in normal_pieces], return_inverse=True
    )
    ranks = dict(zip(normal_pieces.values(), (ranks + 1).tolist(), strict=True))

    def build_row(piece_id: int) -> dict:
        if piece_id in normal_pieces:
            return {
                "piece": normal_pieces[piece_id],
                "merges": _get_piece_merges(normal_pieces[piece_id], ranks),
            }
        if model.is_byte(piece_id):
            byte = bytes.fromhex(model.id_to_piece(piece_id)[3:5])
            return {"piece": byte, "merges": None if byte in ranks else []}
        return {"piece": model.decode([piece_id]).encode(), "merges": None}

    rows = [{"id": piece_id, **build_row(piece_id)} for piece_id in range(len(model))]
    return PieceTable(pa.Table.from_pylist(rows), ranks)


def _find_multibyte_pairs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-ASCII character boundaries and a packed key of up to two bytes from each side."""
    positions = np.flatnonzero(
        ((data[:-1] | data[1:]) > 127) & (data[1:] & 0xC0 != 0x80)
    )
    context = data.take(positions[:, None] + np.arange(-1, 3), mode="clip")
    context[:, 0] *= context[:, 1] > 127
    context[:, 3] *= context[:, 2] > 127
    return positions, context.view(np.uint32).ravel()


def _get_piece_merges(piece: bytes, ranks: dict[bytes, int]) -> list[int] | None:
    """Return the packed merges that form the piece, or None if BPE never produces it."""
    merges, ends = _apply_bpe_merges(piece, ranks)
    merges += [(0, position) for position, byte in enumerate(piece) if byte >= 0xC0]
    packed_merges = sorted(
        (rank << RANK_SHIFT) + (position << POSITION_SHIFT) for rank, position in merges
    )
    return packed_merges if len(ends) == 1 else None


def _apply_bpe_merges(
    data: bytes, ranks: dict[bytes, int]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Run BPE on `data` and return each merge's (rank, position) and each piece's end offset."""
    boundaries = list(
        accumulate((len(char.encode()) for char in data.decode()), initial=0)
    )
    next_boundary = dict(pairwise(boundaries))
    prev_boundary = dict(pairwise(reversed(boundaries)))
    candidates, merges = [], []

    def push_candidate(boundary: int) -> None:
        if 0 < boundary < len(data) and (
            rank := ranks.get(data[prev_boundary[boundary] : next_boundary[boundary]])
        ):
            heappush(
                candidates,
                (rank, boundary, prev_boundary[boundary], next_boundary[boundary]),
            )

    for boundary in boundaries:
        push_candidate(boundary)
    while candidates:
        rank, boundary, start, end = heappop(candidates)
        if (prev_boundary.get(boundary), next_boundary.get(boundary)) == (start, end):
            next_boundary[start], prev_boundary[end] = next_boundary.pop(
                boundary
            ), prev_boundary.pop(boundary)
            merges.append((rank, boundary))
            push_candidate(start)
            push_candidate(end)
    return merges, sorted(prev_boundary)
