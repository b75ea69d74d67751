"""Substring deduplication: remove long passages that already occur in an earlier document.

1. Each sliding window of words has an *anchor* (a minimizer), the minimum hash of the short n-grams
   inside it. Identical windows have the same anchor, and about twenty adjacent windows share one,
   so counting anchors is a cheap way to prune most of the corpus.
2. Windows with a shared anchor are hashed in full to confirm which are duplicates and find the
   first document containing each. Consecutive runs are extracted from that document as passages.
3. Each block of documents compiles its duplicate passages into an Aho-Corasick automaton and scans
   its texts to locate every occurrence. This step compares the actual words, not their hashes.

Automaton size does not grow with the corpus, and each text is scanned by only one automaton. An
exact duplicate of an earlier text is itself one repeated passage and cannot contain a first
occurrence, so it skips the search.
"""

from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldstore.llm.corpus import (
    WHITESPACE,
    read_documents,
    unpack_other_columns,
    pack_other_columns,
)
from coldstore.llm.storage import DocumentBlocks, build_block_table, materialize_parquet
from coldstore.llm.texts import (
    Words,
    get_parent_indices,
    slice_batches,
    unify_vocabularies,
    find_word_boundaries,
)
from coldstore.operators.joins import join_lookup, salted_join

# An automaton can use tens of bytes of memory per byte of its block.
BLOCK_BYTES = 4 << 20

# Longer passages are split into overlapping phrases because the library recurses along each phrase.
_WINDOWS_PER_PHRASE = 1000

_PHRASE_KEY = ["source_block", "source_row", "first_word", "end_word"]
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` any `window` consecutive words also found in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and repeats within a single document are kept. The remaining text retains its
    spacing.

    Returns every row with `n_words` (before removal), `n_removed` and `removed` (word index ranges)
    added, replacing any existing columns with those names. Null, empty and short texts are
    unchanged; a text with all its words removed becomes empty. Rows with the same id are not
    deduplicated against each other. Rows with a null id are never matched or modified.
    """
    text_hash = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias(
        "text_hash"
    )
    blocks = DocumentBlocks(pack_other_columns(docs, text_hash), block_bytes)
    duplicates = materialize_parquet(
        _find_exact_duplicates(
            blocks.rows.select("block", "row", "doc_id", "text_hash.*")
        )
    )
    union_duplicates = partial(duplicates.unionByName, allowMissingColumns=True)
    anchors = blocks.each_with(
        duplicates,
        partial(_count_block_anchors, window),
        "block long, anchor long, holders int",
    )
    anchor_count = F.sum("holders").over(Window.partitionBy("anchor"))
    shared_anchors = (
        anchors.withColumn("holders", anchor_count)
        .filter("holders > 1")
        .drop("holders")
    )
    windows = blocks.each_with(
        union_duplicates(materialize_parquet(shared_anchors)),
        partial(_extract_block_windows, window),
        "block long, hash long, doc_id long, row int, word int, run int, again boolean",
    )
    passage_ranges = materialize_parquet(_find_repeated_passages(windows, window))
    phrases = blocks.each_with(
        passage_ranges.select(_PHRASE_KEY)
        .distinct()
        .withColumnRenamed("source_block", "block"),
        _extract_phrases,
        "block long, source_row int, first_word int, end_word int, source_id long, text string",
    ).withColumnRenamed("block", "source_block")
    block_phrases = salted_join(
        passage_ranges, materialize_parquet(phrases), _PHRASE_KEY, "inner"
    )
    schema = StructType(
        [blocks.rows.schema["others"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    block_phrases = union_duplicates(block_phrases.select("block", "source_id", "text"))
    deduplicated = blocks.each_with(
        block_phrases, partial(_deduplicate_block, window), schema
    )
    return unpack_other_columns(deduplicated, docs, "n_words", "n_removed", "removed")


def _find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return the `block` and row (as `copy`) of each exact duplicate of a text with a lower id."""
    hash_cols = df.columns[3:]
    first_id = F.col("first")
    id_ranges = df.groupBy(hash_cols).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = join_lookup(
        df, materialize_parquet(id_ranges.filter(first_id < F.col("last"))), hash_cols
    )
    return duplicates.filter(F.col("doc_id") > first_id).select(
        "block", F.col("row").alias("copy")
    )


def _find_repeated_passages(windows: DataFrame, window: int) -> DataFrame:
    """Return the word ranges in earlier documents that each `block` must search for."""
    source = F.min(F.struct("doc_id", "block", "row", "word")).over(
        Window.partitionBy("hash")
    )
    duplicate_windows = (
        windows.withColumn("source", source)
        .filter(F.col("again") | (F.col("source.doc_id") < F.col("doc_id")))
        .select(
            "block",
            "run",
            F.col("source.block").alias("source_block"),
            F.col("source.row").alias("source_row"),
            F.col("source.word").alias("word"),
            (F.col("word") - F.col("source.word")).alias("shift"),
        )
    )
    alignment_cols = ["block", "run", "source_block", "source_row", "shift"]
    island_id = F.col("word") - F.row_number().over(
        Window.partitionBy(alignment_cols).orderBy("word")
    )
    return (
        duplicate_windows.withColumn("island", island_id)
        .groupBy(
            *alignment_cols, "island", F.floor(F.col("word") / _WINDOWS_PER_PHRASE)
        )
        .agg(
            F.min("word").alias("first_word"),
            (F.max("word") + window).alias("end_word"),
        )
        .select("block", *_PHRASE_KEY)
    )


def _select_searchable_docs(docs: pa.Table, answers: pa.Table) -> list[pa.Table]:
    """Return non-duplicate rows with a non-null id, sorted by id, in one or more batches."""
    is_original = pc.invert(pc.is_in(docs["row"], answers["copy"].drop_null()))
    originals = docs.select(["doc_id", "row", "text"]).filter(is_original)
    searchable = originals.filter(originals["doc_id"].is_valid())
    return list(slice_batches([searchable.sort_by("doc_id")])) or [searchable]


def _compute_window_anchors(
    docs: pa.Table, window: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, plus each window's start index, document index and anchor."""
    words = Words.between_whitespace(docs["text"])
    ngram_size = max(window // 5, 1)
    starts, offsets = words.gram_starts(window)
    min_hashes = words.gram_hashes(
        np.arange(max(len(words.codes) - ngram_size + 1, 0)), ngram_size
    )
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return words, starts, get_parent_indices(offsets), min_hashes[starts]


def _count_block_anchors(window: int, docs: pa.Table, copies: pa.Table) -> pa.Table:
    """Count the occurrences of each distinct anchor in the block."""
    occurrences = []
    for batch in _select_searchable_docs(docs, copies):
        _, _, doc_indices, anchors = _compute_window_anchors(batch, window)
        is_new = np.diff(doc_indices, prepend=-1) != 0
        is_new[1:] |= anchors[1:] != anchors[:-1]
        occurrences.append(anchors[is_new])
    unique_anchors, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    return build_block_table(
        docs, anchor=unique_anchors, holders=counts.astype(np.int32)
    )


def _extract_block_windows(window: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Return the block's first occurrence of each distinct window that has a shared anchor.

    `again` flags windows that also occur in a later document of the block. Consecutive windows form
    a `run` if they always occur together in the block, so any contiguous part of a run can be
    searched for as a single phrase.
    """
    shared_anchors = answers["anchor"].drop_null()
    occurrences = []
    for batch in _select_searchable_docs(docs, answers):
        words, starts, doc_indices, anchors = _compute_window_anchors(batch, window)
        is_shared = pc.is_in(anchors, shared_anchors).to_numpy(zero_copy_only=False)
        starts = starts[is_shared]
        doc_indices = doc_indices[is_shared]
        columns = {
            "hash": words.gram_hashes(starts, window),
            "doc_id": batch["doc_id"].take(doc_indices),
            "row": batch["row"].take(doc_indices),
            "word": (starts - words.bounds[doc_indices]).astype(np.int32),
        }
        occurrences.append(pa.table(columns))
    hashes, doc_ids, rows, word_indices = (
        column.to_numpy() for column in pa.concat_tables(occurrences).columns
    )
    # Dictionary encoding numbers the distinct windows in order of first occurrence.
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    breaks = np.flatnonzero(
        (np.diff(rows) != 0) | (np.diff(word_indices) != 1) | (np.diff(codes) != 1)
    )
    is_run_start = np.zeros(len(first_indices) + 1, bool)
    is_run_start[
        np.concatenate([codes[breaks] + 1, codes[breaks + 1], codes[-1:] + 1])
    ] = True
    max_doc_ids = doc_ids[first_indices]
    np.maximum.at(max_doc_ids, codes, doc_ids)
    return build_block_table(
        docs,
        hash=hashes[first_indices],
        doc_id=doc_ids[first_indices],
        row=rows[first_indices],
        word=word_indices[first_indices],
        run=np.cumsum(is_run_start[:-1], dtype=np.int32),
        again=max_doc_ids > doc_ids[first_indices],
    )


def _extract_phrases(docs: pa.Table, wanted: pa.Table) -> pa.Table:
    wanted, texts, current_row, words = wanted.sort_by("source_row"), [], None, []
    for row, start, end in zip(
        *(wanted[name].to_pylist() for name in _PHRASE_KEY[1:]), strict=True
    ):
        if row != current_row:
            current_row = row
            words = docs["text"][row].as_py().encode().split()
        texts.append(b" ".join(words[start:end]))
    with_source_id = wanted.append_column(
        "source_id", docs["doc_id"].take(wanted["source_row"])
    )
    return with_source_id.append_column("text", pa.array(texts, pa.string()))


def _deduplicate_block(window: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    phrases = answers.filter(answers["copy"].is_null())
    duplicate_rows = set(answers["copy"].to_pylist())
    batches = slice_batches([docs, phrases])
    word_batches = unify_vocabularies(
        [Words.between_whitespace(batch["text"]) for batch in batches]
    )
    width = max(-(-len(word_batches[0].vocabulary).bit_length() // 6), 1)
    encoded_texts = [
        encoded
        for words in word_batches
        for encoded in _encode_as_symbols(words, width)
    ]
    automaton = _build_automaton(
        encoded_texts[docs.num_rows :], phrases["source_id"].to_pylist()
    )
    n_words = [len(encoded) // width for encoded in encoded_texts[: docs.num_rows]]
    texts = docs["text"].to_pylist()
    removed_spans = []
    for row, doc_id in enumerate(docs["doc_id"].to_pylist()):
        spans = []
        if row in duplicate_rows and n_words[row] >= window:
            spans = [(0, n_words[row])]
        elif len(automaton) and doc_id is not None:
            spans = _find_duplicate_spans(automaton, encoded_texts[row], doc_id, width)
        removed_spans.append(spans)
        if spans:
            texts[row] = _remove_spans(texts[row], spans)
    return pa.table(
        {
            "others": docs["others"],
            "text": pa.array(texts, pa.string()),
            "n_words": n_words,
            "n_removed": [
                sum(end - start for start, end in spans) for spans in removed_spans
            ],
            "removed": pa.array(removed_spans, _SPANS_TYPE),
        }
    )


def _encode_as_symbols(words: Words, width: int) -> list[str]:
    """Encode each text as a string with `width` characters per word.

    The automaton scans a node's children linearly, so each character encodes only six bits. Each
    position within a word uses its own alphabet, so a match cannot start mid-word.
    """
    positions = np.arange(width, dtype=np.int32)
    characters = ((words.codes[:, None] >> 6 * positions) & 63) + 64 * positions + 1
    joined = characters.astype("<u2").tobytes().decode("utf-16-le")
    return [
        joined[start:end] for start, end in pairwise((words.bounds * width).tolist())
    ]


def _build_automaton(
    phrases: list[str], source_ids: list[int]
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, source_id in zip(phrases, source_ids, strict=True):
        automaton.add_word(phrase, (source_id, len(phrase)))
    automaton.make_automaton()
    return automaton


def _find_duplicate_spans(
    automaton: ahocorasick.Automaton, encoded_text: str, doc_id: int, width: int
) -> list[tuple[int, int]]:
    """Return word ranges matching earlier documents, merging overlapping or adjacent ranges."""
    matches = sorted(
        ((end_index + 1 - length) // width, (end_index + 1) // width)
        for end_index, (source_id, length) in automaton.iter(encoded_text)
        if source_id < doc_id
    )
    spans = matches[:1]
    for start, end in matches[1:]:
        if start > spans[-1][1]:
            spans.append((start, end))
        elif end > spans[-1][1]:
            spans[-1] = (spans[-1][0], end)
    return spans


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove word spans and their trailing whitespace (also leading, if a span ends the text)."""
    data = text.encode()
    starts, ends, _ = find_word_boundaries(np.frombuffer(data, np.uint8))
    segments, offset = [], 0
    for start, end in spans:
        if end < len(starts):
            segments.append(data[offset : starts[start]])
            offset = starts[end]
        else:
            segments.append(data[offset : ends[start - 1] if start else 0])
            offset = len(data)
    return b"".join([*segments, data[offset:]]).decode()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, removed word count and a hash of the remaining words."""
    deduplicated = drop_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITESPACE))
    normalized = F.regexp_replace(trimmed, r"[\x09-\x0D]\s*| \s+", " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )
