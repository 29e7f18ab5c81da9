"""Tests that compare token counts with SentencePiece's unigram encoder."""

import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loanloom.llm import jobs
from loanloom.llm.subwords import tokenizer_file
from loanloom.llm.token_counts import TokenCounter
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, table_rows

# SentencePiece's piece type enum values.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(scores, byte_fallback):
    """Return a serialised unigram model protobuf with no text or whitespace normalisation."""
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    piece_fields = (
        field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for piece, score, piece_type in pieces
    )
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    return (
        b"".join(piece_fields)
        + field(2, trainer_spec)
        + field(3, field(1, b"identity") + b"\x20\x00")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.booleans(),
    st.text("aab é漢", max_size=30),
)
def test_counter_handles_ties_unknown_characters_and_cross_word_pieces(
    scores, byte_fallback, text
):
    model = build_unigram_model(scores, byte_fallback)
    expected = len(SentencePieceProcessor(model_proto=model).encode(text))
    assert TokenCounter(model, scores, byte_fallback).count_texts(pa.array([text])) == [
        expected
    ]


def test_counter_from_file_handles_edge_cases_long_text_and_empty_input(
    spark, tmp_path
):
    path = tmp_path / "small.model"
    scores = {
        "▁": -2.5,
        "▁ka": -3.0,
        "ka": -2.0,
        "lo": -2.0,
        "kalo": -4.0,
        "x": -1.0,
        "xx": -2.0,
    }
    path.write_bytes(build_unigram_model(scores, byte_fallback=True))
    encoder = SentencePieceProcessor(str(path))
    n_tokens = TokenCounter.from_file(path).count()
    rows = [*EDGE_CASE_DOCS, (1, generate_text(1, 100_000))]
    expected = [(row[0], len(encoder.encode(row[1] or ""))) for row in rows]
    assert_rows(documents(spark, rows).select("doc_id", n_tokens), expected)
    assert documents(spark, []).select(n_tokens).collect() == []


def test_token_counts_job_matches_unigram_and_approximates_bpe(spark, tiny_dir):
    path = tokenizer_file("piece_bpe_32k.model")
    scores = TokenCounter.from_file(path, ranked=True).scores
    unigram = SentencePieceProcessor(
        model_proto=build_unigram_model(scores, byte_fallback=True)
    )
    ids, texts = map(list, zip(*table_rows(tiny_dir, "documents", "doc_id", "text")))
    counts = list(map(len, unigram.encode(texts)))
    assert_rows(jobs.token_counts(spark, tiny_dir), zip(ids, counts))
    assert (
        0.95
        < sum(counts) / sum(map(len, SentencePieceProcessor(path).encode(texts)))
        < 1.05
    )
