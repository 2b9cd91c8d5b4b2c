"""Test the price parity audit's shuffle volume and its handling of duplicates, nulls and data skew."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from pricefall.reports import parity, queries
from pricefall.session import configured
from pricefall.sources import schemas
from tests.support.compare import assert_matches_sql
from tests.support.tables import create_dataframe, sale, write_data_dir


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_wholesaler_and_small_buyer_sales():
    """Generate a year of sales of two products to one wholesaler and many small buyers."""
    rng = Random(3)
    return [
        sale(
            i,
            date(2025, 1, 1) + timedelta(rng.randrange(365)),
            product_id=rng.choice(["P1", "P2"]),
            distributor_id=f"D{max(rng.randrange(-30, 300), 0)}",
            net_price_per_lens=Decimal(rng.randrange(965, 1035)) / 1000,
        )
        for i in range(1_000)
    ]


def sales_shuffled(rows):
    """Execute ``rows`` and count the records written by shuffles of unaggregated sales."""
    rows._jdf.queryExecution().toRdd().count()
    total = 0
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange" and "total_lenses" in node.output().mkString(
            ","
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_sales_are_shuffled_once_for_aggregation_and_once_for_both_joins(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = parity.materialize

    def materialize_spy(rows):
        materialized_dfs.append(rows)
        return original_materialize(rows)

    monkeypatch.setattr(parity, "materialize", materialize_spy)
    sales = make_wholesaler_and_small_buyer_sales()
    data_dir = write_data_dir(tmp_path, fact_transactions=sales)
    flagged_df = queries.audit_price_parity(spark, data_dir)
    assert_matches_sql(flagged_df, queries.audit_price_parity, data_dir)
    assert (
        sum(map(sales_shuffled, [*materialized_dfs, flagged_df]))
        == 2 * len(sales) + flagged_df.count()
    )


@pytest.mark.parametrize("different_ids", [1, 1_000])
def test_skips_repartition_when_sales_are_skewed_to_one_day(
    spark, tmp_path, different_ids
):
    skewed_sales = [sale(f"crowd {i % different_ids}") for i in range(1_000)]
    data_dir = write_data_dir(
        tmp_path,
        fact_transactions=make_wholesaler_and_small_buyer_sales() + skewed_sales,
    )
    flagged_df = queries.audit_price_parity(spark, data_dir)
    assert (
        "REPARTITION" not in flagged_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_matches_sql(flagged_df, queries.audit_price_parity, data_dir)


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_deduplicates_sales_and_drops_rows_with_null_required_columns(
    spark, partitions
):
    rows = [
        sale("peer", distributor_id="A", net_price_per_lens=1),
        sale("two prices", distributor_id="B", net_price_per_lens=2),
        sale("two prices", distributor_id="B", net_price_per_lens=4),
        sale("no id", distributor_id="C", net_price_per_lens=9)
        | {"transaction_id": None},
        sale("no peers", product_id="P2"),
        *(
            sale(column) | {column: None}
            for column in (
                "product_id",
                "distributor_tier",
                "distributor_id",
                "transaction_date",
                "total_lenses",
            )
        ),
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        flagged_df = parity.audit_price_parity(
            create_dataframe(spark, schemas.LEDGER, rows * 2), 30, 0.97, 1.03
        )
        actual_df = flagged_df.orderBy("net_price_per_lens").select(
            "transaction_id", "peer_sales", "side", "best_price"
        )
        assert actual_df.collect() == [
            ("peer", 3, "below", 2),
            ("two prices", 2, "below", 1),
            ("two prices", 2, "below", 1),
            (None, 3, "above", 1),
        ]
