"""Tests for skew joins, the bitmap filter, connected components, and work tables."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from pricefall.llm import skew
from pricefall.llm.components import connected_components, find_local_roots
from pricefall.llm.runtime import work_tables
from pricefall.session import configured
from pricefall.sources.scratch import materialize, get_checkpoint_dir


def reference_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_skew_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    key_counts_df = materialize(skewed_df.groupBy("key").count())
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = skew.skew_join(skewed_df, key_counts_df, "key", "count").withColumn(
            "task", spark_partition_id()
        )
        partition_stats = (
            joined_df.groupBy("task").agg(count("*"), F.sum("count")).collect()
        )
    assert sum(row[2] for row in partition_stats) == 10_000**2 + 20_000
    assert max(row[1] for row in partition_stats) < 3_000


@pytest.mark.parametrize("words", [1, skew.SIEVE_WORDS])
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    docs_df = spark.range(1000).selectExpr("nullif(id, 7) AS doc_id")
    keys_df = materialize(docs_df.where("doc_id IS NULL OR doc_id < 30"))
    matched, unmatched = (
        {row.doc_id for row in df.collect()}
        for df in skew.split_by_bitmap_filter(docs_df, keys_df)
    )
    assert {None, *range(30)} - {7} <= matched and len(matched) + len(unmatched) == len(
        matched | unmatched
    ) == 1000
    assert (len(matched) == 30) == (words > 1)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_find_local_roots_matches_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert find_local_roots(20, left, right).tolist() == reference_component_roots(
        20, edges
    )


def test_connected_components_handles_chain_large_star_and_cycles(spark):
    chain = Random(3).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(50, 400)),
        (30, 30),
        (31, 32),
        (32, 31),
    ]
    with work_tables(spark) as checkpoint:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long"), checkpoint
            ).collect()
        )
    assert [roots.get(node, node) for node in range(401)] == reference_component_roots(
        401, edges
    )


def test_work_tables_use_checkpoint_dir_and_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), work_tables(spark) as checkpoint:
        file = Path(checkpoint(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and get_checkpoint_dir(spark).removeprefix("file:") in str(
            file
        )
        raise ZeroDivisionError
    assert not file.exists()
