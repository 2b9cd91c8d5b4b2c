"""Test bin completion against exhaustive search, and packed sequences against the documents' token IDs."""

from collections import Counter, defaultdict
from itertools import accumulate, chain
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricefall.llm.bin_completion import (
    pack_best_fit_decreasing,
    compute_lower_bound,
    pack_bins,
)
from pricefall.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from pricefall.llm.tokenizer import ID_TYPE, resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_documents, generate_text


def brute_force_min_bins(lengths, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin's load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, lengths, capacity):
    assert (
        sorted(chain.from_iterable(bins)) == sorted(lengths)
        and max(map(sum, bins)) <= capacity
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), min_size=1, max_size=10)
    | st.lists(st.integers(5, 16), min_size=8, max_size=11)
)
@example([15, 12, 12, 9, 6, 6])
def test_packing_is_optimal_with_enough_steps(lengths):
    bins = pack_bins(lengths, 30, steps=10**6)
    assert_valid_packing(bins, lengths, 30)
    assert (
        compute_lower_bound(lengths, 30)
        <= len(bins)
        == brute_force_min_bins(lengths, 30)
    )


def test_search_beats_best_fit_and_falls_back_with_zero_steps():
    rng = Random(4)
    lengths = [rng.randint(300, 900) for _ in range(2000)]
    search_bins = pack_bins(lengths, 2048, steps=4000)
    greedy_bins = pack_best_fit_decreasing(lengths, 2048)
    assert_valid_packing(search_bins, lengths, 2048)
    assert (
        len(search_bins) <= 1.01 * compute_lower_bound(lengths, 2048) < len(greedy_bins)
    )
    assert pack_bins(lengths, 2048, steps=0) == greedy_bins


def test_best_fit_reaches_lower_bound_for_equal_length_chunks():
    assert (
        compute_lower_bound([700] * 1000, 2048)
        == len(pack_best_fit_decreasing([700] * 1000, 2048))
        == 500
    )


def test_every_token_is_packed_exactly_once(spark):
    rows = make_edge_case_documents() + [
        (100 + n, generate_text(n, 1 + n % 70)) for n in range(400)
    ]
    path = resolve_tokenizer_path("word_bpe_49k.json")
    capacity = 128
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            expected[
                doc_id,
                chunk_index,
                start,
                np.array(token_ids[start : start + capacity], ID_TYPE).tobytes(),
            ] += 1

    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows), path, 0, capacity),
        capacity,
        pool_pieces=300,
    )
    chunks = packed_df.orderBy("offset").collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in chunks)
        == expected
    )
    chunks_by_sequence = defaultdict(list)
    for row in chunks:
        chunks_by_sequence[row.sequence_id].append(row)
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        sequence_chunks = chunks_by_sequence[sequence.sequence_id]
        assert [*sequence.offsets, sequence.n_tokens] == list(
            accumulate((row.length for row in sequence_chunks), initial=0)
        )
        assert (
            sequence.ids == b"".join(row.ids for row in sequence_chunks)
            and len(sequence.ids) <= 4 * capacity
        )
    assert (
        len(sequences)
        == len(chunks_by_sequence)
        <= 1.01 * sum(row.length for row in chunks) / capacity
    )


def test_identical_chunks_are_distributed_across_pools_and_keep_extra_columns(spark):
    chunks_df = spark.range(3000).selectExpr(
        "4L AS length", "'extra' AS pool", "'extra' AS piece", "'x' AS OFFSET"
    )
    packed_df = pack_chunks(chunks_df, 8, pool_pieces=500)
    assert (
        packed_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    rows = packed_df.collect()
    assert Counter((row.pool, row.piece) for row in rows) == {("extra", "extra"): 3000}
    assert 1500 <= len({row.sequence_id for row in rows}) <= 1504


@pytest.mark.parametrize("length", ["9L", "bigint(NULL)"])
def test_rejects_oversized_or_null_chunk_length(spark, length):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_chunks(spark.range(1).selectExpr(f"id + {length} AS length"), 8)
