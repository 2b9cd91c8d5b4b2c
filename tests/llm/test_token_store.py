"""Tests for per-word encoding, grammar compression, and token store round trips."""

from functools import cache
from itertools import accumulate, chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from pricefall.llm.grammar import Grammar
from pricefall.llm.token_store import (
    read_stored_documents,
    read_stored_tokens,
    write_token_store,
)
from pricefall.llm.tokenizer import ID_TYPE, TextEncoder, resolve_tokenizer_path
from pricefall.session import configured
from tests.llm.support import by_id, documents, make_edge_case_documents

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"aZ'sé.,<1 \n\t  　̸́\x85\x1cΣİ", " ", " the", "'ll"])
).map("".join)


@cache
def both(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return TextEncoder(Tokenizer.from_file(resolve_tokenizer_path(name))), tokenizer


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_encoder(encoder, texts):
    return pa.concat_arrays(
        list(encoder.encode(pa.array(texts, pa.string())))
    ).to_pylist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(max_size=30) | EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_library_tokenizer(name, texts):
    encoder, tokenizer = both(name)
    assert encoder.by_word and encode_with_encoder(
        encoder, texts
    ) == encode_with_library(tokenizer, texts)


def test_encoder_falls_back_to_full_text_when_word_splitting_is_unsupported():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer)
    texts = ["One, two.", ""]
    assert not encoder.by_word and encode_with_encoder(
        encoder, texts
    ) == encode_with_library(tokenizer, texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12), st.data())
def test_grammar_expands_any_range_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats, ID_TYPE)
    grammar = Grammar.compress(ids)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_compresses_repeated_sequences_into_nested_rules():
    grammar = Grammar.compress(
        np.tile(np.random.default_rng(1).integers(0, 50_000, 300), 40)
    )
    assert (
        len(grammar.symbols) + 2 * len(grammar.left) < 700
        and grammar.lengths.max() >= 300
    )


@pytest.fixture(scope="module")
def store(spark, sample_dir, tmp_path_factory):
    """Write a token store using several tasks and return its path and the expected (doc_id, token IDs) pairs in order."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows = make_edge_case_documents() + [
        (row["doc_id"] + 100, row["text"]) for row in reversed(sample)
    ]
    path = str(tmp_path_factory.mktemp("store"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            documents(spark, rows),
            path,
            resolve_tokenizer_path("byte_bpe_50k.json"),
            end_id=2,
        )
    rows.sort(key=lambda row: (by_id(row[0]), crc32((row[1] or "").encode())))
    encoded = encode_with_library(
        both("byte_bpe_50k.json")[1], [text for _, text in rows]
    )
    return path, [(doc_id, [*ids, 2]) for (doc_id, _), ids in zip(rows, encoded)]


def deserialize_token_rows(rows):
    return [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]


def test_store_round_trips_ids_in_order_using_under_two_bytes_per_token(spark, store):
    path, expected = store
    rows = read_stored_documents(spark, path).orderBy("start").collect()
    lengths = [len(ids) for _, ids in expected]
    assert deserialize_token_rows(rows) == expected
    assert [(row.start, row.n_tokens) for row in rows] == list(
        zip(accumulate(lengths, initial=0), lengths)
    )
    shard_files = list(Path(path, "shards").glob("part-*"))
    assert len(shard_files) > 1 and sum(
        file.stat().st_size for file in shard_files
    ) < 1.5 * sum(lengths)


def test_store_supports_random_access_by_doc_id_and_token_offset(spark, store):
    path, expected = store
    doc_rows = (
        read_stored_documents(spark, path, between=(8, 400)).orderBy("start").collect()
    )
    assert deserialize_token_rows(doc_rows) == [
        row for row in expected if row[0] is not None and 8 <= row[0] <= 400
    ]
    chunks = read_stored_tokens(spark, path, 12_345, 456_789).orderBy("start").collect()
    all_ids = list(chain.from_iterable(ids for _, ids in expected))
    assert chunks[0].start == 12_345
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), ID_TYPE).tolist()
        == all_ids[12_345:456_789]
    )


def test_write_fails_if_store_already_exists(spark, store):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, []),
            store[0],
            resolve_tokenizer_path("byte_bpe_50k.json"),
            end_id=2,
        )
