"""Test that streaming output is independent of input batching, arrival order and restarts."""

import os
import time
from random import Random

import pyarrow.parquet as pq
import pytest

from pricefall import Star
from pricefall.session import configured
from pricefall.sources import parquet, schemas
from pricefall.streaming import ledger_streams, order_streams, queries, runtime
from tests.support.compare import assert_matches_sql
from tests.support.example import write_example
from tests.support.faults import stopping_at
from tests.support.tables import (
    create_arrow_table,
    list_data_files,
    collect_as_map,
    order,
    read_rows,
    sale,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FileStreamInput:
    """A streaming source directory that tests append rows to, one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.table = table
        folder.mkdir()

    def deliver(self, *records, days_old=0):
        staging_file = self.folder / "_arriving"
        pq.write_table(create_arrow_table(self.table, records), staging_file)
        os.utime(staging_file, (0, max(time.time() - days_old * 86400, 0)))
        staging_file.rename(
            self.folder / f"part-{len(list_data_files(self.folder))}.parquet"
        )
        return runtime.read_parquet_stream(
            self.spark, str(self.folder), self.table.schema
        )


@pytest.mark.parametrize(
    ("query", "owner", "write"),
    [
        (queries.stream_price_orders, runtime, "save"),
        (queries.stream_discount_alerts, runtime, "save"),
        (queries.stream_current_orders, parquet, "move_partitions"),
        (queries.stream_quarterly_kpis, ledger_streams, "save"),
        (queries.stream_weekly_price_realization, ledger_streams, "save"),
        (queries.stream_promotion_spend, ledger_streams, "save"),
        (queries.stream_lapsed_distributors, ledger_streams, "save"),
    ],
)
def test_stream_resumes_after_post_write_crash_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, query, owner, write
):
    with stopping_at(owner, write, call=2, damage=getattr(owner, write)):
        query(spark, awkward_dir, str(tmp_path))
    assert spark.streams.active == []
    assert_matches_sql(query(spark, awkward_dir, str(tmp_path)), query, awkward_dir)
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 3


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, schemas.LEDGER)
    Random(5).shuffle(rows)
    source = FileStreamInput(
        spark, tmp_path / "fact_transactions.parquet", schemas.LEDGER
    )
    for part in range(7):
        source.deliver(*rows[part::7])
    kpis_df = queries.stream_quarterly_kpis(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(kpis_df, queries.stream_quarterly_kpis, awkward_dir)
    assert not (tmp_path / "out" / "landing").exists()


def test_priced_and_quarantined_orders_are_deduplicated_across_runs(spark, tmp_path):
    star = Star.from_parquet(spark, write_example(tmp_path / "dimensions"))
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)
    first_batch = [order(1), order(2, quantity_boxes=-1)]
    for batch in (first_batch, [*first_batch, order(1, 2)]):
        priced_df = order_streams.start_order_pricing_stream(
            source.deliver(*batch), star, str(tmp_path)
        ).finish()
    assert sorted(priced_df.select("transaction_id", "revision").collect()) == [
        ("1", 1),
        ("1", 2),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine_df.select("transaction_id", "status").collect() == [
        ("2", "bad_quantity")
    ]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, tmp_path, capsys):
    input_df = FileStreamInput(spark, tmp_path / "inbox", schemas.LEDGER).deliver(
        *[sale(1)] * 50, sale(2)
    )
    stream = ledger_streams.start_quarterly_kpis_stream(input_df, str(tmp_path))
    assert stream.finish().first().transactions == 2
    stream.query.explain()
    assert "partial_min" in capsys.readouterr().out.partition("Exchange")[2]


def test_running_stream_alerts_per_batch_and_picks_up_tier_changes(spark, tmp_path):
    star = Star.from_parquet(spark, write_example(tmp_path / "dimensions"))
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)
    input_df = source.deliver(
        order(1, discount_pct="0.18"), order(2, discount_pct="0.1801")
    )
    stream = order_streams.start_discount_alerts_stream(
        input_df, star, str(tmp_path), trigger={"processingTime": "0 seconds"}
    )
    try:
        stream.query.processAllAvailable()
        write_example(
            tmp_path / "dimensions", dim_distributors=[("D1", "North", "Tier 3")]
        )
        source.deliver(order(3, discount_pct="0.18"))
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert collect_as_map(
        spark.read.parquet(f"{tmp_path}/alerts"), "transaction_id", "batch"
    ) == {"2": 0, "3": 1}


def test_order_book_moves_orders_across_partitions_and_ignores_stale_revisions(
    spark, tmp_path
):
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)

    def ingest_and_get_monthly_boxes(*records):
        return collect_as_map(
            order_streams.start_order_book_stream(
                source.deliver(*records), str(tmp_path)
            ).finish(),
            "month",
            "boxes",
        )

    assert ingest_and_get_monthly_boxes(
        order(1), order(2, 3, quantity_boxes=0), order(3, day="2026-01-09")
    ) == {1: 2, 3: 2}
    january_files = list_data_files(tmp_path / "book" / "year=2026" / "month=1")
    assert ingest_and_get_monthly_boxes(
        order(1, 2, "2026-04-01", quantity_boxes=5), order(2, 1)
    ) == {1: 2, 4: 5}
    assert collect_as_map(
        spark.read.parquet(f"{tmp_path}/book"), "transaction_id", "revision"
    ) == {"1": 2, "3": 1}
    assert list_data_files(tmp_path / "book" / "year=2026" / "month=1") == january_files


def test_late_sale_cutoff_is_midnight_three_weeks_after_week_start(spark, tmp_path):
    on_time_sale = sale(
        "in time", "2025-03-09", posted_at="2025-03-23T23:59:59.999999+00:00"
    )
    late_sale = sale("late", "2025-03-03", posted_at="2025-03-24T00:00:00+00:00")
    input_df = FileStreamInput(spark, tmp_path / "inbox", schemas.LEDGER).deliver(
        on_time_sale, late_sale, late_sale
    )
    (week,) = (
        ledger_streams.start_weekly_realization_stream(input_df, str(tmp_path))
        .finish()
        .collect()
    )
    assert (str(week.week_start), week.txn_count, week.late_count) == (
        "2025-03-03",
        1,
        1,
    )
    assert spark.read.parquet(f"{tmp_path}/late_sales").select(
        "transaction_id"
    ).collect() == [("late",)]


def test_late_sale_splits_or_removes_inactivity_gap(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.LEDGER)

    def ingest_and_get_gap_days(*records, **kwargs):
        stream = ledger_streams.start_lapsed_distributors_stream(
            source.deliver(*records, **kwargs), str(tmp_path)
        )
        return sorted(row.days_silent for row in stream.finish().collect())

    assert ingest_and_get_gap_days(sale(1, "2025-01-01"), sale(2, "2025-07-20")) == [
        200
    ]
    assert ingest_and_get_gap_days(sale(3, "2025-04-02"), days_old=100) == [91, 109]
    assert ingest_and_get_gap_days(
        sale(4, "2025-04-01"), sale(5, "2025-12-31", quantity_boxes=-1)
    ) == [109, 164]


def test_file_with_epoch_modification_time_is_processed(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.LEDGER)
    for index, days_old in enumerate([0, 10**6]):
        stream = ledger_streams.start_quarterly_kpis_stream(
            source.deliver(sale(index), days_old=days_old), str(tmp_path)
        )
        assert stream.finish().first().transactions == index + 1


def test_revision_rewrites_only_one_bucket_in_month_partition(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)
    initial_df = source.deliver(*map(order, range(40)))
    order_streams.start_order_book_stream(
        initial_df, str(tmp_path), orders_per_month=3 * parquet.ROWS_PER_BUCKET
    ).finish()
    files_before = list_data_files(tmp_path / "book")
    totals_df = order_streams.start_order_book_stream(
        source.deliver(order(7, 2, quantity_boxes=5)), str(tmp_path)
    ).finish()
    assert totals_df.collect() == [("P1", 2026, 3, 40, 83, 1)]
    assert (
        len(files_before),
        len(files_before - list_data_files(tmp_path / "book")),
    ) == (4, 1)


def test_order_book_is_read_once_per_batch(spark, tmp_path, monkeypatch):
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)
    order_streams.start_order_book_stream(
        source.deliver(*map(order, range(40))), str(tmp_path)
    ).finish()
    read_paths = []
    original_read = parquet.PartitionedTable.read

    def spy_read(table, partitions=None):
        read_paths.append(table.path)
        return original_read(table, partitions)

    monkeypatch.setattr(parquet.PartitionedTable, "read", spy_read)
    changes_df = source.deliver(
        order(7, 2, quantity_boxes=5),
        order(8, 2, quantity_boxes=0),
        order(9),
        order(40),
    )
    assert order_streams.start_order_book_stream(
        changes_df, str(tmp_path)
    ).finish().collect() == [("P1", 2026, 3, 40, 83, 1)]
    assert read_paths.count(f"{tmp_path}/book") == 1


@pytest.mark.parametrize("moves", [1, 2])
def test_revision_is_applied_exactly_once_after_crash_writing_book_or_totals(
    spark, tmp_path, moves
):
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)
    order_streams.start_order_book_stream(
        source.deliver(order(1), order(2)), str(tmp_path)
    ).finish()
    changes_df = source.deliver(order(1, 2, "2026-04-01", quantity_boxes=5), order(3))
    with stopping_at(parquet, "move_partitions", call=moves):
        order_streams.start_order_book_stream(changes_df, str(tmp_path)).finish()
    totals_df = order_streams.start_order_book_stream(
        changes_df, str(tmp_path)
    ).finish()
    assert sorted(totals_df.collect()) == [
        ("P1", 2026, 3, 2, 4, 0),
        ("P1", 2026, 4, 1, 5, 1),
    ]


def test_totals_preserve_null_keys_and_drop_empty_groups(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)

    def ingest_and_get_totals(*records):
        return set(
            order_streams.start_order_book_stream(
                source.deliver(*records), str(tmp_path)
            )
            .finish()
            .collect()
        )

    null_id_order = order(0, None, product_id="P2") | {"transaction_id": None}
    null_product_orders = [order(1, product_id=None), order(2, product_id=None)]
    expected_initial = {
        ("P2", 2026, 3, 1, 2, 0),
        (None, 2026, 3, 2, 4, 0),
        ("P1", 2026, 5, 1, 2, 0),
    }
    assert (
        ingest_and_get_totals(
            null_id_order,
            *null_product_orders,
            *null_product_orders,
            order(3, day="2026-05-04"),
        )
        == expected_initial
    )
    expected_updated = {("P2", 2026, 3, 2, 4, 1), (None, 2026, 3, 1, 2, 0)}
    assert (
        ingest_and_get_totals(
            order(1, 2, product_id="P2"), order(3, 2, "2026-05-04", quantity_boxes=None)
        )
        == expected_updated
    )
    assert ingest_and_get_totals() == expected_updated


def test_pricing_writes_each_output_table_once_per_batch(spark, tmp_path, monkeypatch):
    star = Star.from_parquet(spark, write_example(tmp_path / "dimensions"))
    input_df = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES).deliver(
        order(1), order(2, quantity_boxes=-1)
    )
    written_dfs = []
    original_write = type(input_df).write.fget

    def spy_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(type(input_df), "write", property(spy_write))
    assert (
        order_streams.start_order_pricing_stream(input_df, star, str(tmp_path))
        .finish()
        .count()
        == 1
    )
    assert len(written_dfs) == 2


def test_deduplicates_against_all_invalid_and_all_valid_batches(spark, tmp_path):
    star = Star.from_parquet(
        spark, write_example(tmp_path / "dimensions", dim_promotions=[])
    )
    source = FileStreamInput(spark, tmp_path / "inbox", schemas.ORDER_LINES)
    invalid_orders = [order(1, product_id=None), order(2, distributor_id=None)]
    valid_orders = [order(3), order(4) | {"transaction_id": None}]
    for batch in (invalid_orders * 2, valid_orders * 2, invalid_orders + valid_orders):
        priced_df = order_streams.start_order_pricing_stream(
            source.deliver(*batch), star, str(tmp_path)
        ).finish()
    assert priced_df.select("transaction_id").orderBy("transaction_id").collect() == [
        (None,),
        ("3",),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "transaction_id", "status"
    )
    assert sorted(quarantine_df.collect()) == [
        ("1", "unknown_product"),
        ("2", "unknown_distributor"),
    ]
