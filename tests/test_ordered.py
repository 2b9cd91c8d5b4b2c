"""Test sliced windows against native Spark windows, using a skewed key that spans many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead

from pricefall.operators.ordered import (
    SlicedWindow,
    lead_value,
    with_global_row_number,
    lag_value,
    running_sum,
)
from pricefall.plans.queries import contract_term_history
from pricefall.reports.queries import distributor_pareto, number_transactions
from pricefall.session import configured
from tests.support.compare import assert_matches_sql, assert_same_table


@pytest.fixture(autouse=True)
def many_slices(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 3 WHEN id % 5 > 0 THEN id % 7 END AS key"
    return spark.range(600).selectExpr(
        key_expr, "(id * 7919) % 601 AS place", "id % 11 AS amount"
    )


def test_row_numbers_are_consecutive_across_partitions(rows):
    numbered_df = with_global_row_number(rows, [desc("place")], "number").orderBy(
        desc("place")
    )
    assert [row.number for row in numbered_df.collect()] == list(range(1, 601))


def test_skewed_key_is_split_across_partitions(rows):
    slice_sizes_df = (
        SlicedWindow.over(rows, ["key"], ["place"])
        .sliced.where("key = 3")
        .groupBy("_slice")
        .count()
    )
    assert max(row["count"] for row in slice_sizes_df.collect()) < 100


@pytest.mark.parametrize("kept", ["true", "place < 30 OR place > 500"])
def test_running_sum_lag_and_lead_match_native_window(rows, kept):
    sliced_window = (
        SlicedWindow.over(rows, ["key"], ["place"])
        .where(kept)
        .with_columns(
            so_far=running_sum("amount"),
            before=lag_value("amount"),
            after=lead_value("amount"),
        )
    )
    window = Window.partitionBy("key").orderBy("place")
    window_functions = {
        "so_far": F.sum("amount"),
        "before": lag("amount"),
        "after": lead("amount"),
    }
    expected_df = rows.where(kept).withColumns(
        {name: function.over(window) for name, function in window_functions.items()}
    )
    assert_same_table(sliced_window.rows().toArrow(), expected_df.toArrow())


@pytest.mark.parametrize(
    "query", [number_transactions, distributor_pareto, contract_term_history]
)
def test_query_results_are_independent_of_partition_boundaries(
    spark, awkward_dir, query
):
    assert_matches_sql(query(spark, awkward_dir), query, awkward_dir)
