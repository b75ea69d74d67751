"""Pack tokenized documents into training sequences, splitting only those longer than a sequence."""

import json
import os
from functools import cache, partial
from math import ceil
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coldstore.llm.best_fit import best_fit_decreasing
from coldstore.llm.corpus import (
    select_id_and_text,
    read_documents,
    resolve_tokenizer_path,
)
from coldstore.llm.texts import (
    TextArray,
    Words,
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_to_bytes,
    get_parent_indices,
    concat_ranges,
    slice_batches,
    expand_words_to_tokens,
    unify_vocabularies,
)
from coldstore.llm.workers import Batches, map_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each shard fills thousands of sequences and wastes about one more than global packing would.
SHARD_BYTES = 32 << 20

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"

# Bytes that cannot start a UTF-8 whitespace character.
_BEGINS_WORD = np.arange(256) > 0x20
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))

_WORDS_PER_CALL = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize texts with a byte-level BPE tokenizer and pack them using best-fit decreasing.

    Each document is encoded as its token ids followed by `end_id`. Documents longer than a sequence
    are split into full-length pieces, with the remainder in the first piece. Returns one row per
    piece: `doc_id`, `piece`, `start` within the document, `length`, `ids` as little-endian 32-bit
    integers, and the assigned `sequence_id` and `offset`.

    Documents are hash-partitioned into shards, each packed by one task, so tokens are never
    shuffled and the result is independent of input partitioning and order. A null or empty text is
    encoded as just `end_id`. Special token strings are treated as plain text. All rows are packed,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    definition = Path(
        tokenizer_path or resolve_tokenizer_path(DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    _require_byte_level(json.loads(definition))
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 1
    )
    num_shards = ceil(total_bytes / shard_bytes)
    row_hash = F.xxhash64("doc_id", "text")
    partitioned = texts.repartition(num_shards, row_hash).sortWithinPartitions(
        "doc_id", row_hash
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    return map_batches(
        partitioned,
        partial(_pack_shard, broadcast_definition, sequence_length, end_id),
        _PIECES_SCHEMA,
    )


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Return the concatenated binary `ids` and piece `offsets` for each `sequence_id`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    by_sequence = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return by_sequence.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def build_packing_plan(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with their checksum, `ids_crc32`."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if definition.get("normalizer") or not expected.items() <= pre_tokenizer.items():
        raise ValueError(
            "packing needs a byte-level BPE tokenizer that leaves the text as it is"
        )


def _pack_shard(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    doc_ids, word_batches = [], []
    for docs in slice_batches(batches):
        doc_ids.append(pa.array(docs["doc_id"].to_pylist(), pa.int64()))
        word_batches.append(_pretokenize(docs["text"]))
    if not word_batches:
        return
    word_batches = unify_vocabularies(word_batches)
    encoded_vocabulary = _encode_vocabulary(
        definition.value, word_batches[0].vocabulary
    )
    pieces = [
        _split_into_pieces(
            ids, *expand_words_to_tokens(words, *encoded_vocabulary), capacity, end_id
        )
        for ids, words in zip(doc_ids, word_batches, strict=True)
    ]
    lengths = np.concatenate([batch["length"] for batch in pieces])
    bins, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = (TaskContext.get().partitionId() << 32) + bins
    for batch, start in zip(
        pieces, lengths_to_offsets([len(batch) for batch in pieces]), strict=False
    ):
        batch_slice = slice(start, start + len(batch))
        with_sequence_ids = batch.append_column(
            "sequence_id", pa.array(sequence_ids[batch_slice])
        )
        yield with_sequence_ids.append_column("offset", pa.array(offsets[batch_slice]))


def _pretokenize(texts: TextArray) -> Words:
    """Split texts before a word's leading space and between a letter and punctuation.

    Tokens never span these boundaries, so each segment can be tokenized independently.
    """
    data, offsets = flatten_to_bytes(texts)
    is_leading_space = (data[:-1] == 32) & _BEGINS_WORD[data[1:]]
    last_positions = offsets[1:] - 1
    is_leading_space[
        last_positions[(last_positions >= 0) & (last_positions < len(is_leading_space))]
    ] = False
    is_boundary = _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    is_boundary[:-1] |= is_leading_space[1:]
    return Words.cut(data, offsets, is_boundary)


def _encode_vocabulary(
    definition: str, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word, returning flattened token ids and per-word offsets.

    Words with a leading space can be concatenated and encoded together, which avoids most tokenizer
    calls. Word boundaries are then recovered from the token byte lengths.
    """
    tokenizer, token_lengths = _load_tokenizer(definition)
    ids = [np.empty(0, "<u4")]
    for start in range(0, len(vocabulary), _WORDS_PER_CALL):
        runs: list[list[bytes]] = []
        for word in vocabulary.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        ):
            if runs and len(word) > 1 and word[0] == 32 and _BEGINS_WORD[word[1]]:
                runs[-1].append(word)
            else:
                runs.append([word])
        texts = [b"".join(run).decode() for run in runs]
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids.extend(np.array(encoding.ids, "<u4") for encoding in encodings)
    ids = np.concatenate(ids)
    return ids, lengths_to_offsets(token_lengths[ids]).searchsorted(
        lengths_to_offsets(byte_lengths(vocabulary))
    )


@cache
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and each token's byte length (one byte per token character)."""
    # Each task has one core, so the tokenizer's own threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return tokenizer, np.array([len(token) for token in tokens], np.int32)


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = get_parent_indices(lengths_to_offsets(piece_counts))
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                token_ids, lengths_to_offsets(ends - starts) * token_ids.itemsize
            ),
        }
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2,048-token sequences."""
    return build_packing_plan(pack_documents(read_documents(spark, data_dir)))
