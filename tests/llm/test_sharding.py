"""Test shard assignment against the optimal contiguous partitioning found by brute force."""

from collections import Counter
from functools import cache
from itertools import groupby
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pricefall.llm import sharding
from pricefall.session import configured
from tests.llm.support import collect_multiset, documents, make_edge_case_documents


def brute_force_min_max_shard_size(sizes, shard_count):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return solve(0, shard_count)


def random_rows(hot_key_row_count):
    rng = Random(hot_key_row_count)
    group_keys = [rng.randrange(200) for _ in range(300)] + [None] * hot_key_row_count
    rng.shuffle(group_keys)
    return [
        (doc_id, int(rng.lognormvariate(4, 1)) + 1, group_key)
        for doc_id, group_key in enumerate(group_keys)
    ]


CASES = {
    "ordinary": random_rows(0),
    "a third in one group": random_rows(150),
    "nine equal groups": [(doc_id, 5, doc_id) for doc_id in range(9)],
    "fewer groups than shards": [(1, 5, 1), (2, 0, 2), (3, 9, 3)],
}


@pytest.mark.parametrize("case", CASES)
def test_minimizes_largest_shard_without_splitting_groups(spark, monkeypatch, case):
    monkeypatch.setattr(sharding, "PAGE_BOUNDARIES", 8)
    input_df = spark.createDataFrame(CASES[case], "doc_id long, bytes long, kin long")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            sharding.assign_shards(input_df, 8, col("bytes"), col("kin"))
            .orderBy("shard", "slot")
            .collect()
        )
    groups = [
        list(members) for _, members in groupby(rows, lambda row: (row.shard, row.kin))
    ]
    shards = [list(members) for _, members in groupby(rows, lambda row: row.shard)]
    assert sorted(row[:3] for row in rows) == CASES[case]
    assert len(groups) == len({row.kin for row in rows})
    assert [group[0].doc_id for group in groups] == sorted(
        min(row.doc_id for row in group) for group in groups
    )
    assert [shard[0].shard for shard in shards] == list(range(min(8, len(groups))))
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    shard_sizes = sorted(sum(row.bytes for row in shard) for shard in shards)
    assert shard_sizes[-1] == brute_force_min_max_shard_size(
        [sum(row.bytes for row in group) for group in groups], 8
    )
    if case == "a third in one group":
        assert shard_sizes[-2] < 1.4 * sum(shard_sizes[:-1]) / 7


def test_write_shards_writes_all_rows_in_order_and_colocates_duplicate_texts(
    spark, tmp_path
):
    sharding.write_shards(
        documents(spark, make_edge_case_documents()), str(tmp_path / "shards"), 3
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text") == Counter(
        make_edge_case_documents()
    )
    assert collect_multiset(written_df, "size", "row", "`odd.name`") == {
        ("extra",) * 3: len(make_edge_case_documents())
    }
    assignments = {
        (text or "", shard)
        for text, shard in collect_multiset(written_df, "text", "shard")
    }
    assert len(assignments) == len(dict(assignments)) and {
        shard for _, shard in assignments
    } == {0, 1, 2}
    assigned_df = sharding.assign_shards(
        documents(spark, make_edge_case_documents()),
        3,
        sharding.text_size(),
        sharding.text_group_key(),
    )
    written_table = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("shards/*/part-*")))
    )
    assert written_table["doc_id"].to_pylist() == [
        row.doc_id for row in assigned_df.orderBy("shard", "slot").collect()
    ]
