"""Tests for sequence packing against the tokenizers library and a naive best-fit search."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldstore.llm.best_fit import best_fit_decreasing
from coldstore.llm.corpus import read_documents, resolve_tokenizer_path
from coldstore.llm.packing import (
    DEFAULT_TOKENIZER,
    pack_documents,
    sequence_packing,
    build_training_sequences,
)
from tests.compare import assert_same_rows
from tests.llm.rows import EDGE_CASE_ROWS, create_documents_df, with_conflicting_columns


def expected_chunks(rows, seq_len):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            range(len(ids) % seq_len or seq_len, len(ids) + 1, seq_len)
        ):
            start = max(end - seq_len, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_tokens_per_sequence(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    return list(token_counts.values())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_decreasing_matches_linear_search(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 32), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins, _ = best_fit_decreasing(np.array(lengths, int), 32)
    assert sorted(np.bincount(bins, lengths)) == sorted(bin_loads)


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    chunks = sequence_packing(spark, data_dir).collect()
    rows = read_documents(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks(rows, 2048)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    token_counts = count_tokens_per_sequence(chunks)
    assert (
        max(token_counts) == 2048
        and len(token_counts) <= 1.005 * sum(token_counts) / 2048
    )


def test_random_text_matches_reference_tokenizer_across_shards(spark):
    rng = Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x85",
        "\x1f",
        "a",
        "'s",
        "'",
        "é",
        "7",
        ".",
    ]
    parts += ["語", "😀", "мир", "<|endoftext|>", "\0"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(2000)]
    chunks = pack_documents(
        create_documents_df(spark, rows), sequence_length=16, shard_bytes=50_000
    ).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected_chunks(rows, 16))
    assert max(count_tokens_per_sequence(chunks)) == 16


def test_packs_edge_case_rows_and_places_chunks_at_their_offsets(spark):
    packed = pack_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    chunks = packed.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], expected_chunks(EDGE_CASE_ROWS, 2048)
    )
    sequences = {
        row.sequence_id: row.ids for row in build_training_sequences(packed).collect()
    }
    assert all(
        sequences[c.sequence_id][4 * c.offset :].startswith(c.ids) for c in chunks
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_text(spark, rows):
    chunks = pack_documents(create_documents_df(spark, rows)).collect()
    assert [chunk.length for chunk in chunks] == [1] * len(rows)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
