"""Document fingerprints based on closed syncmers, implemented as native column expressions.

A k-mer (k consecutive symbols) is a closed syncmer if its first or last s-mer has the smallest
hash. Selection is context-independent, so a passage yields the same anchors in any document. About
2 in every k - s + 1 positions are anchors, and any k - s consecutive positions contain at least
one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstore.llm.corpus import let

# Thai, Lao, kana and ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"

# Word- and character-level symbol patterns. The word pattern splits very long words and treats each
# character of an unspaced script as one word.
WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerScheme:
    """Syncmer parameters: the regex for one symbol, and the k-mer and s-mer lengths in symbols."""

    symbol: str = WORD_PATTERN
    k: int = 10
    s: int = 3


def extract_syncmers(text: Column, scheme: SyncmerScheme = SyncmerScheme()) -> Column:
    """Return the closed syncmers of a text in order, as structs of start `position` and `hash`.

    Both ends are padded with k - 1 empty symbols, so even the shortest text has an anchor and
    positions start at 1 - k. Null is treated as an empty string.
    """
    padding = F.array_repeat(F.lit(""), scheme.k - 1)
    window_size = scheme.k - scheme.s + 1
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(scheme.symbol), 0)

    def hash_smers(symbols: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(symbols) - scheme.s),
            lambda start: F.hash(
                *(symbols[start + offset] for offset in range(scheme.s))
            ),
        )

    def select_syncmers(hashes: Column) -> Column:
        covering_offsets = sorted({*range(0, window_size, scheme.s), window_size - 1})
        return F.transform(
            _closed_syncmer_positions(hashes, window_size),
            lambda start: F.struct(
                (start - (scheme.k - 1)).alias("position"),
                F.hash(*(hashes[start + offset] for offset in covering_offsets)).alias(
                    "hash"
                ),
            ),
        )

    return let(let(F.concat(padding, matches, padding), hash_smers), select_syncmers)


def fingerprint(text: Column, scheme: SyncmerScheme = SyncmerScheme()) -> Column:
    """Serialise the anchors as `hash:distance` entries, with positions delta-encoded.

    Distances from the previous anchor preserve the layout but, unlike absolute positions, are
    unaffected by insertions elsewhere in the text.
    """

    def serialize_anchors(anchors: Column) -> Column:
        def format_entry(anchor: Column, idx: Column) -> Column:
            previous_position = F.coalesce(
                F.get(anchors, idx - 1).position, F.lit(1 - scheme.k)
            )
            hex_hash = F.hex(anchor.hash.cast("long").bitwiseAND(0xFFFFFFFF))
            return F.concat(
                hex_hash, F.lit(":"), F.hex(anchor.position - previous_position)
            )

        return F.array_join(F.transform(anchors, format_entry), " ")

    return let(extract_syncmers(text, scheme), serialize_anchors)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of the entries in two fingerprints.

    Anchors match only if both the hash and the distance from the previous anchor are equal.
    """

    def jaccard(entries: Column) -> Column:
        intersection = F.array_intersect(entries[0], entries[1])
        return F.size(intersection) / F.size(F.array_union(entries[0], entries[1]))

    return let(F.array(F.split(one, " "), F.split(other, " ")), jaccard)


def with_fingerprints(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Add or replace a `fingerprint` column computed from the full `text`.

    Rows are processed independently with no shuffle, including duplicates and rows without an id.
    Equal texts have equal fingerprints, and null is treated as an empty string. Runtime is linear
    in text length.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(F.col("text").cast("string"), scheme)
    )


def _closed_syncmer_positions(hashes: Column, window_size: int) -> Column:
    """Return the start positions of the windows whose first or last hash is the minimum."""

    def filter_positions(minima: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.size(hashes) - window_size),
            lambda start: minima[start]
            == F.least(hashes[start], hashes[start + (window_size - 1)]),
        )

    return let(_sliding_minima(hashes, window_size), filter_positions)


def _sliding_minima(values: Column, window_size: int) -> Column:
    """Return the minimum of the window starting at each position, doubling the span each pass."""
    if window_size == 1:
        return values
    offset = window_size // 2
    return let(
        _sliding_minima(values, window_size - offset),
        lambda minima: F.zip_with(
            minima, F.slice(minima, offset + 1, F.size(minima)), _pairwise_min
        ),
    )


def _pairwise_min(one: Column, other: Column) -> Column:
    return F.least(one, other)
