"""Tests for the lattice encoder against the SentencePiece library, and for round-trip decoding."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from coldstore.llm.corpus import read_documents, resolve_tokenizer_path
from coldstore.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    sentencepiece_round_trip,
)
from tests.compare import assert_same_rows
from tests.llm.rows import EDGE_CASE_ROWS, create_documents_df, with_conflicting_columns
from tests.tables import create_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(DEFAULT_MODEL))


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    rows = sentencepiece_round_trip(spark, data_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        n: library.encode(t) for n, t in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_random_pieces_and_unknown_characters_match_sentencepiece(spark, library):
    rng = Random(0)
    parts = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    parts += [
        " ",
        " " * 21,
        "\n",
        "\t",
        "aaaaaaa",
        "-" * 37,
        "\0",
        "①",
        "🦩",
        "<s>",
        "<0x41>",
    ] * 400
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(12)))) for n in range(3000)]
    encoded = encode_pieces(
        create_documents_df(spark, rows), block_bytes=30_000
    ).collect()
    assert sorted(encoded) == [(n, text, library.encode(text)) for n, text in rows]


def test_edge_case_rows_and_long_character_runs_round_trip(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "a" * 50_000),
        (8, "xé" * 3000),
        (9, " " * 5000),
        (10, "е" * 999),
    ]
    decoded = decode_pieces(
        encode_pieces(with_conflicting_columns(create_documents_df(spark, rows)))
    ).collect()
    assert_same_rows([(row.doc_id, row.decoded) for row in decoded], rows)
    assert {row.text: row.ids for row in decoded if not row.text} == {
        None: None,
        "": [],
    }


def test_long_character_runs_match_sentencepiece(spark, library):
    rng = Random(1)
    texts = ["b" + "a" * 500_000, "x" + " " * 5001, "=" * 2999, "the" * 700, "ко" * 999]
    texts += [
        "".join(rng.choices(letters, k=3000)) for letters in ("aeinrst", "aeé", "аеонт")
    ]
    encoded = (
        encode_pieces(create_documents_df(spark, enumerate(texts)))
        .drop("text")
        .collect()
    )
    assert [row.ids for row in sorted(encoded)] == library.encode(texts)


def test_decode_handles_control_ids_nulls_and_invalid_utf8(spark, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xE2>")
    df = create_df(
        spark,
        "ids array<int>",
        [([1, *hello_ids, None, 2],), ([*hello_ids, lead_byte_id],)],
    )
    assert [row.decoded for row in decode_pieces(df).collect()] == ["Hello", "Hello�"]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_handles_input_without_text(spark, rows):
    decoded = decode_pieces(encode_pieces(create_documents_df(spark, rows)))
    assert decoded.select("doc_id", "decoded").collect() == rows
