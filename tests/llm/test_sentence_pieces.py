"""Test suffix-array encoding against the SentencePiece library."""

import struct
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pricefall.llm.arrays import to_code_points
from pricefall.llm.piece_model import PieceModel
from pricefall.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from pricefall.llm.suffix_array import Patterns
from pricefall.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_documents


@pytest.fixture(scope="module")
def bpe_file():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """Write a hand-encoded unigram model with synthetic pieces and scores and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {
        "▁": -2.03,
        "a": -3.07,
        "b": -3.31,
        "c": -4.13,
        "ab": -3.97,
        "bc": -3.59,
        "▁a": -4.51,
        "c▁b": -4.79,
    }
    special_pieces = [
        encode_field(1, piece) + bytes([0x18, kind])
        for piece, kind in ((b"<unk>", 2), (b"<s>", 3), (b"</s>", 3))
    ]
    normal_pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(
        b"".join(encode_field(1, piece) for piece in special_pieces + normal_pieces)
    )
    return str(path)


@cache
def both(path):
    return PieceCodec(PieceModel(path)), SentencePieceProcessor(model_file=path)


def assert_matches_library(path, texts):
    codec, reference = both(path)
    token_ids = pa.concat_arrays(list(codec.encode(pa.array(texts, pa.string()))))
    assert token_ids.to_pylist() == reference.encode(texts, num_threads=1)
    decoded = pa.concat_arrays(list(codec.decode(token_ids)))
    assert decoded.to_pylist() == [
        reference.decode(row) or "" for row in token_ids.to_pylist()
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(max_size=40) | st.text("the an.-=é中▁\n", max_size=60),
        min_size=1,
        max_size=8,
    )
)
def test_bpe_matches_library_on_arbitrary_text(bpe_file, texts):
    assert_matches_library(bpe_file, texts)


@settings(deadline=None)
@given(st.lists(st.text("abc xy", max_size=25), min_size=1, max_size=5))
def test_unigram_segmentation_matches_library(unigram_file, texts):
    assert_matches_library(unigram_file, texts)


def test_bpe_matches_library_on_corpus_and_repeated_characters(bpe_file, sample_dir):
    runs = [
        character * length
        for character in " -a"
        for length in (2, 3, 15, 16, 17, 33, 100)
    ]
    assert_matches_library(
        bpe_file,
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist() + runs,
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=30), min_size=1),
    st.sets(st.text("abd", min_size=1, max_size=9), min_size=1),
)
def test_suffix_array_finds_all_matches_within_text_boundaries(texts, patterns):
    patterns, (code_points, offsets) = sorted(patterns), to_code_points(
        pa.array(texts, pa.string())
    )
    expected = [
        (offset + position, pattern_index)
        for text, offset in zip(texts, offsets)
        for position in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, position)
    ]
    assert (
        sorted(zip(*Patterns(patterns).occurrences(code_points, offsets))) == expected
    )


def test_edge_case_documents_round_trip(spark, bpe_file):
    docs_df = documents(spark, [*make_edge_case_documents(), (50, "a▁b")])
    *rows, lossy_row = decode_pieces(
        encode_pieces(docs_df, bpe_file), bpe_file
    ).collect()
    assert (len(rows), lossy_row.decoded, lossy_row.round_trip) == (
        len(make_edge_case_documents()),
        "a b",
        False,
    )
    for row in rows:
        assert (
            row.round_trip
            and row.decoded == (row.text or "")
            and row.ids == both(bpe_file)[1].encode(row.decoded)
        )


def test_malformed_token_ids_decode_to_well_defined_text(spark, bpe_file):
    # These synthetic token ID sequences are deliberately malformed.
    hello_id, lead_byte_id = both(bpe_file)[1].piece_to_id(["▁Hello", "<0xC3>"])
    malformed_df = spark.createDataFrame(
        [(None,), ([1, hello_id, 2],), ([-5, None],), ([lead_byte_id],)],
        "ids array<int>",
    )
    assert [row.decoded for row in decode_pieces(malformed_df, bpe_file).collect()] == [
        "",
        "Hello",
        " ⁇  ⁇ ",
        "�",
    ]
