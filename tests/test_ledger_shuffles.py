"""Test the shuffle volume and output file layout of ledger compaction and merges."""

from collections import Counter
from pathlib import Path

import pytest

from pricefall.operators.periods import SALE_PARTITION_COLUMNS
from pricefall.plans import ledger_upkeep, queries
from pricefall.session import configured
from pricefall.sources import parquet, schemas
from tests.support.compare import assert_matches_sql, assert_same_table
from tests.support.example import write_example
from tests.support.tables import list_data_files, create_dataframe, order, sale

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffled_full_rows(df):
    """Execute ``df`` and count the records written by shuffles of full-width sale rows."""
    df._jdf.queryExecution().toRdd().count()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange" and "product_name" in node.output().mkString(
            ","
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of full-width rows shuffled by each ledger write."""
    counts = []
    original_overwriting = parquet._overwriting

    def overwriting_spy(rows, partition_by=()):
        if partition_by == SALE_PARTITION_COLUMNS:
            counts.append(count_shuffled_full_rows(rows))
        return original_overwriting(rows, partition_by)

    monkeypatch.setattr(parquet, "_overwriting", overwriting_spy)
    return counts


# With broadcast joins disabled, joining the orders to the promotions costs one extra shuffle.
@pytest.mark.parametrize(
    ("settings", "order_shuffles"), [({}, 1), (NO_BROADCAST_CONF, 2)]
)
def test_write_and_merge_each_shuffle_stored_sales_once(
    spark, tmp_path, shuffled, settings, order_shuffles
):
    unaffected_sales = [sale(f"march {i}") for i in range(30)]
    affected_sales = [sale(f"december {i}", "2025-12-01") for i in range(20)]
    valid_orders = [
        order("december 0", 2),
        order("december 1", 2, "2025-12-02"),
        *map(order, range(10)),
    ]
    cancelled_order = order("december 2", 2, quantity_boxes=0)
    data_dir = write_example(
        tmp_path,
        fact_transactions=unaffected_sales + affected_sales,
        order_lines=[*valid_orders, cancelled_order],
    )
    with configured(spark, settings):
        merged_df = queries.merge_orders_into_ledger(spark, data_dir)
    assert_matches_sql(merged_df, queries.merge_orders_into_ledger, data_dir)
    assert shuffled == [
        len(unaffected_sales + affected_sales),
        len(affected_sales) + order_shuffles * len(valid_orders),
    ]


def test_compaction_deduplicates_before_shuffle(spark, tmp_path, shuffled):
    data_dir = write_example(
        tmp_path,
        fact_transactions=[sale("resent")] * 5_000 + [sale(1), sale(2), sale(2)],
    )
    assert_matches_sql(
        queries.compact_ledger(spark, data_dir), queries.compact_ledger, data_dir
    )
    assert 0 < sum(shuffled) < 10


def test_large_partition_is_split_across_tasks_and_merges_correctly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "ROWS_PER_BUCKET", 50)
    sales = [sale("alone", "2024-01-05"), *map(sale, range(90))]
    orders = [
        *(order(i, 2, "2025-03-04") for i in range(10)),
        *(order(i, 2, quantity_boxes=0) for i in range(10, 20)),
        *(order(i, 2) for i in range(70, 200)),
    ]
    data_dir = write_example(
        tmp_path / "in", fact_transactions=sales * 2, order_lines=orders
    )
    queries.compact_ledger(spark, data_dir, str(tmp_path))
    files_per_partition = Counter(
        str(Path(file).parent)
        for file in list_data_files(tmp_path / "fact_transactions.parquet")
    )
    assert files_per_partition == {
        "sale_year=2024/sale_month=1": 1,
        "sale_year=2025/sale_month=3": 4,
    }
    with configured(spark, NO_BROADCAST_CONF):
        merged_df = queries.merge_orders_into_ledger(spark, data_dir, str(tmp_path))
    assert_matches_sql(merged_df, queries.merge_orders_into_ledger, data_dir)


def test_compaction_preserves_null_ids_null_dates_and_distinct_rows_with_same_id(
    spark, tmp_path
):
    rows = [
        sale(1),
        sale(1, quantity_boxes=2),
        sale(2, transaction_date=None),
        sale(3) | {"transaction_id": None},
    ]
    ledger_df = create_dataframe(spark, schemas.LEDGER, rows * 2)
    compacted_df = ledger_upkeep.compact(ledger_df, str(tmp_path / "ledger")).read()
    assert_same_table(
        compacted_df.select(ledger_df.columns).toArrow(),
        create_dataframe(spark, schemas.LEDGER, rows).toArrow(),
    )
