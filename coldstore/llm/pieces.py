"""SentencePiece encoding, using a lattice built with joins, and decoding.

Texts are pre-tokenized into words wherever no piece can span two adjacent bytes. Each distinct word
in the corpus is then encoded once: its substrings are joined to the piece table to form the lattice
edges, and the Viterbi algorithm selects the best path.
"""

import json
from base64 import b64encode
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.llm.corpus import (
    select_id_and_text,
    let,
    read_documents,
    resolve_tokenizer_path,
)
from coldstore.llm.piece_table import (
    POSITION_SHIFT,
    RANK_SHIFT,
    SPACE_MARK,
    PieceTable,
    SplitRules,
    load_piece_table,
)
from coldstore.llm.storage import (
    DocumentBlocks,
    materialize_bucketed,
    build_block_table,
    get_shuffle_partitions,
)
from coldstore.llm.texts import (
    TextArray,
    Words,
    to_list_array,
    lengths_to_offsets,
    flatten_to_bytes,
    slice_batches,
    expand_words_to_tokens,
    unify_vocabularies,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# A task needs about 7x its block size in memory. Smaller blocks mean more word lookups overall.
BLOCK_BYTES = 16 << 20

# The Viterbi pass is quadratic in word length, so longer byte runs are split at piece boundaries.
MAX_WORD_LENGTH = 512

# Each lattice edge is packed into one integer with the same layout as a merge: end offset (in the
# rank bits), start offset, then piece id. A high flag bit sorts all edges after all merges.
_EDGE = 1 << 62
_ID_MASK = (1 << POSITION_SHIFT) - 1
_START_MASK = (1 << RANK_SHIFT) - 1 - _ID_MASK


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row with a SentencePiece BPE model, returning `doc_id`, `text` and `ids`.

    The ids match those of the SentencePiece library, which also treats U+2581 as a space. Null text
    yields null ids and empty text yields an empty array. Duplicate rows and rows with a null id are
    encoded normally. Other columns are ignored.
    """
    piece_table = load_piece_table(model_path or resolve_tokenizer_path(DEFAULT_MODEL))
    blocks = DocumentBlocks(select_id_and_text(docs), block_bytes)
    split_rules = piece_table.seams()
    words = blocks.each(
        partial(_build_block_vocabulary, split_rules),
        "block long, code int, word string",
    )
    words = words.repartition(get_shuffle_partitions(docs.sparkSession), "word")
    words = materialize_bucketed(words, "word")
    ids_type = "array<short>" if piece_table.rows.num_rows <= 1 << 15 else "array<int>"
    lexicon = encode_words(words, piece_table).withColumn(
        "ids", F.col("ids").cast(ids_type)
    )
    return blocks.each_with(
        words.join(lexicon.hint("merge"), "word").drop("word"),
        partial(_encode_block, split_rules),
        "doc_id long, text string, ids array<int>",
    )


def encode_words(words: DataFrame, piece_table: PieceTable) -> DataFrame:
    """Return each distinct `word` with its token `ids`. Words must be non-empty.

    Each lattice is built and searched within its word's partition, so edges are never shuffled.
    The piece table is broadcast; it has one row per vocabulary entry.
    """
    pieces = words.sparkSession.createDataFrame(piece_table.rows)
    start = F.col("start")
    end = F.col("end")
    word_bytes = F.col("word").cast("binary")
    starts = F.sequence(
        F.greatest(end - piece_table.longest_piece(), F.lit(0)), end - 1
    )
    substrings = (
        words.select("word")
        .distinct()
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.octet_length(word_bytes))))
        .withColumn("start", F.explode(starts))
        .withColumn("piece", F.substring(word_bytes, start + 1, end - start))
    )
    edge = (
        _EDGE
        + end * (1 << RANK_SHIFT)
        + start.cast("long") * (1 << POSITION_SHIFT)
        + pieces.id
    )
    lattices = (
        substrings.join(F.broadcast(pieces.dropna()), "piece")
        .groupBy("word")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )
    merges = _array_literal(
        piece_table.rows["merges"].to_pylist(), "array<array<long>>"
    )
    return lattices.select("word", _viterbi(F.col("edges"), merges).alias("ids"))


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` text column, replacing any existing column with that name.

    Null `ids` decode to null. Control ids, null elements and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes become U+FFFD.
    """
    piece_table = load_piece_table(model_path or resolve_tokenizer_path(DEFAULT_MODEL))
    base64_pieces = [
        b64encode(piece).decode() for piece in piece_table.rows["piece"].to_pylist()
    ]
    id_to_piece = _array_literal(base64_pieces, "array<binary>").cast("array<string>")
    joined = F.array_join(
        F.transform("ids", lambda piece_id: F.get(id_to_piece, piece_id)), ""
    )
    return df.withColumn(
        "decoded", let(F.make_valid_utf8(joined), _strip_leading_space)
    )


def _strip_leading_space(text: Column) -> Column:
    return F.substr(text, text.startswith(" ").cast("int") + 1)


def _array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal from a single JSON string, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)


def _viterbi(edges: Column, merges: Column) -> Column:
    """Return the piece ids on the best path through the sorted edges.

    A path is an array of its merges followed by its edges. `best[p]` is the best path over the
    first p bytes, and `leader` is the best candidate so far for the next position. Each position is
    finalized by its single-byte edge, which has no merges.
    """
    null_path = F.lit(None).cast("array<long>")

    def relax_edge(state: Column, edge: Column) -> Column:
        start_bits = edge.bitwiseAND(_START_MASK)
        start = F.shiftright(start_bits, POSITION_SHIFT)
        shifted_merges = F.transform(
            merges[edge.bitwiseAND(_ID_MASK)], lambda merge: merge + start_bits
        )
        piece_path = F.sort_array(
            F.concat(shifted_merges, state.best[start], F.array(edge))
        )
        byte_path = F.concat(state.best[start], F.array(edge))
        updated_best = F.concat(state.best, F.array(F.least(state.leader, byte_path)))
        return F.when(
            start + 1 == F.size(state.best), _viterbi_state(updated_best, null_path)
        ).otherwise(_viterbi_state(state.best, F.least(state.leader, piece_path)))

    def extract_ids(state: Column) -> Column:
        path_edges = F.filter(
            F.element_at(state.best, -1), lambda entry: entry >= _EDGE
        )
        return F.transform(
            path_edges, lambda edge: edge.bitwiseAND(_ID_MASK).cast("int")
        )

    initial_best = F.array(F.array()).cast("array<array<long>>")
    return F.aggregate(
        edges, _viterbi_state(initial_best, null_path), relax_edge, extract_ids
    )


def _viterbi_state(best_paths: Column, best_candidate: Column) -> Column:
    return F.struct(best_paths.alias("best"), best_candidate.alias("leader"))


def _pretokenize(texts: TextArray, seams: SplitRules) -> Words:
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, SPACE_MARK, " "), " "
    )
    data, offsets = flatten_to_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_split = seams.between(data)
    is_split[offsets[(offsets > 0) & (offsets < len(data))] - 1] = True
    word_offsets = np.concatenate([[0], np.flatnonzero(is_split) + 1, [len(data)]])
    for i in np.flatnonzero(np.diff(word_offsets) > MAX_WORD_LENGTH):
        for split in seams.within(
            data[word_offsets[i] : word_offsets[i + 1]].tobytes(), MAX_WORD_LENGTH
        ):
            is_split[word_offsets[i] + split - 1] = True
    return Words.cut(data, offsets, is_split)


def _pretokenize_block(docs: pa.Table, seams: SplitRules) -> list[Words]:
    return unify_vocabularies(
        [_pretokenize(batch["text"], seams) for batch in slice_batches([docs])]
    )


def _build_block_vocabulary(seams: SplitRules, docs: pa.Table) -> pa.Table:
    words = _pretokenize_block(docs, seams)[0].vocabulary.cast(pa.string())
    return build_block_table(
        docs, code=np.arange(len(words), dtype=np.int32), word=words
    )


def _encode_block(seams: SplitRules, docs: pa.Table, lexicon: pa.Table) -> pa.Table:
    ids_by_code = lexicon.sort_by("code")["ids"].combine_chunks()
    token_ids = ids_by_code.flatten().cast(pa.int32()).to_numpy()
    token_offsets = lengths_to_offsets(ids_by_code.value_lengths())
    encoded_batches = []
    for batch, words in zip(
        slice_batches([docs]), _pretokenize_block(docs, seams), strict=True
    ):
        ids = to_list_array(*expand_words_to_tokens(words, token_ids, token_offsets))
        ids = pc.if_else(batch["text"].is_valid(), ids, pa.scalar(None, ids.type))
        encoded_batches.append(
            batch.select(["doc_id", "text"]).append_column("ids", ids)
        )
    return pa.concat_tables(encoded_batches)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `ids`, token count and whether decoding restores the original text."""
    encoded = encode_pieces(read_documents(spark, data_dir))
    decoded = decode_pieces(
        encoded.select("doc_id", "ids", F.sha2("text", 256).alias("digest"))
    )
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded_sha256",
        F.col("decoded_sha256").eqNullSafe(F.col("digest")).alias("round_trip"),
    )
