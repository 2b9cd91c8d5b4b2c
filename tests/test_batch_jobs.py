"""Tests for batch job outputs, incremental writes, and failure recovery."""

import csv
import json
from datetime import date
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest

from pricefall import Star, catalog
from pricefall.plans import full_run, ledger_upkeep, queries
from pricefall.plans.contract_upkeep import ContractStore
from pricefall.plans.exports import STANDARD_ANALYSES
from pricefall.plans.full_run import STAGES, PipelineRun
from pricefall.plans.monthly_summary import MonthlySummary
from pricefall.sources import parquet, schemas
from pricefall.sources.parquet import read_table
from tests.support.compare import assert_matches_sql, assert_same_table, run_sql
from tests.support.example import ORDERS, write_example
from tests.support.faults import stopping_at
from tests.support.tables import (
    list_data_files,
    create_dataframe,
    collect_as_map,
    order,
    sale,
)

LEDGER_FOLDER = "fact_transactions.parquet"


def read_output_lines(output_dir):
    return [
        line
        for file in sorted(Path(output_dir).glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    orders_df = create_dataframe(spark, schemas.ORDER_LINES, ORDERS)
    orders_df.drop("redeemed").withColumn(
        "revision", orders_df.revision.cast("string")
    ).write.parquet(str(tmp_path / "order_lines.parquet"))
    with pytest.raises(
        schemas.SchemaError,
        match="revision is string, not int; column redeemed .* is missing",
    ):
        queries.validate_order_lines(spark, str(tmp_path))


def test_job_refuses_to_overwrite_input(spark, tmp_path):
    data_dir = write_example(tmp_path, fact_transactions=[sale(1)])
    with pytest.raises(ValueError, match="would replace the input"):
        queries.compact_ledger(spark, data_dir, f"file://{data_dir}/.")
    assert Star.from_parquet(spark, data_dir).ledger.count() == 1


def test_validation_deduplicates_revisions_and_partitions_by_outcome(spark, tmp_path):
    orders = [
        order(1),
        order(1),
        order(2),
        order(2, 2, discount_pct=15),
        order(3, quantity_boxes=0),
    ]
    queries.validate_order_lines(
        spark, write_example(tmp_path / "in", order_lines=orders), str(tmp_path)
    )

    def read_partition(outcome):
        partition_df = spark.read.parquet(f"{tmp_path}/orders/outcome={outcome}")
        return sorted(
            partition_df.select("transaction_id", "discount_pct", "status").collect()
        )

    assert read_partition("clean") == [("1", Decimal("0.1"), "valid")]
    assert read_partition("quarantine") == [("2", 15, "bad_discount")]
    assert read_partition("retired") == [
        ("2", Decimal("0.1"), "superseded"),
        ("3", Decimal("0.1"), "cancelled"),
    ]


def test_rebuilding_star_schema_overwrites_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "star")
    queries.build_star_schema(spark, write_example(tmp_path / "first"), output_dir)
    source_dir = write_example(
        tmp_path / "second", order_lines=[order("N1"), order("N2", product_id="p1")]
    )
    assert collect_as_map(
        queries.build_star_schema(spark, source_dir, output_dir),
        "transaction_id",
        "net_revenue",
    ) == {"N1": 162}
    quarantine_df = spark.read.parquet(f"{output_dir}/orders/outcome=quarantine")
    assert collect_as_map(quarantine_df, "transaction_id", "status") == {
        "N2": "unknown_product"
    }
    for table in schemas.DIMENSIONS:
        assert_same_table(
            read_table(spark, output_dir, table).toArrow(),
            read_table(spark, source_dir, table).toArrow(),
        )
    (profile,) = map(json.loads, read_output_lines(f"{output_dir}/profile.json"))
    assert (profile["transactions"], profile["products"], profile["asp"]) == (1, 4, 0.9)


def test_saved_analyses_match_reference_sql(spark, awkward_dir, tmp_path):
    summary_rows = queries.run_sql_analyses(spark, awkward_dir, str(tmp_path)).collect()
    assert [row.analysis for row in summary_rows] == list(STANDARD_ANALYSES)
    for name, row_count, control_total in summary_rows:
        query = catalog.queries()[name]
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), query, awkward_dir)
        control_values = run_sql(catalog.get_reference_sql(query), awkward_dir)[
            STANDARD_ANALYSES[name].control_column
        ].to_pylist()
        assert (row_count, control_total) == (len(control_values), sum(control_values))
    assert spark.sql("SELECT count(*) FROM dim_products").first()[0] == 10


def test_runs_single_analysis_by_name(spark, awkward_dir):
    summary_df = queries.run_sql_analyses(
        spark, awkward_dir, analysis="concentration_hhi"
    )
    assert collect_as_map(summary_df, "analysis", "row_count") == {
        "concentration_hhi": 1
    }
    with pytest.raises(ValueError, match="Unknown analysis hhi"):
        queries.run_sql_analyses(spark, awkward_dir, analysis="hhi")


def test_exported_reports_match_query_results_in_order(spark, sample_dir, tmp_path):
    queries.export_summary_reports(spark, sample_dir, str(tmp_path))
    query_by_report = {
        "quarterly_kpi_summary": "quarterly_summary",
        "monthly_trend": "monthly_trend",
        "product_family_analysis": "family_summary",
        "distributor_scorecard": "distributor_scorecard",
        "pricing_recommendations": "price_opportunities",
        "promotion_roi": "promotion_summary",
    }
    for report, query_name in query_by_report.items():
        csv_records = []
        for file in sorted((tmp_path / "reports" / f"{report}.csv").glob("part-*")):
            with open(file, newline="", encoding="utf-8") as csv_file:
                csv_records += csv.DictReader(csv_file)
        for record, row in zip(
            csv_records,
            catalog.queries()[query_name](spark, sample_dir).collect(),
            strict=True,
        ):
            assert {
                key: type(row[key])(text) if text else None
                for key, text in record.items()
            } == row.asDict()


def test_compaction_preserves_data_and_can_rewrite_single_partition(
    spark, awkward_dir, tmp_path
):
    ledger_df = Star.from_parquet(spark, awkward_dir).ledger
    path = str(tmp_path / LEDGER_FOLDER)
    table = ledger_upkeep.compact(ledger_df, path)
    files_before = list_data_files(path)
    ledger_upkeep.compact(table.read(), path, months=[(2025, 7)])
    queries.compact_ledger(
        spark, awkward_dir, str(tmp_path), month_of=date(2024, 2, 10)
    )
    rewritten_partitions = {
        str(Path(file).parent) for file in files_before ^ list_data_files(path)
    }
    assert rewritten_partitions == {
        "sale_year=2025/sale_month=7",
        "sale_year=2024/sale_month=2",
    }
    assert_same_table(
        table.read().select(ledger_df.columns).toArrow(), ledger_df.distinct().toArrow()
    )
    assert (
        queries.compact_ledger(spark, str(tmp_path))
        .where("rows_in != rows_out")
        .isEmpty()
    )


@pytest.fixture
def ledger_and_orders(tmp_path):
    ledger = [
        sale("old", "2024-01-05"),
        sale("moved", "2025-11-03"),
        sale("gone", "2025-12-01"),
        sale("stays"),
    ]
    orders = [
        order("moved", 2),
        order("gone", 2, quantity_boxes=0),
        order("stays", 2, discount_pct=None),
        order("new"),
    ]
    return write_example(
        tmp_path / "in", fact_transactions=ledger * 2, order_lines=orders
    )


EXPECTED_MERGE_ACTIONS = {
    "old": "kept",
    "stays": "kept",
    "moved": "updated",
    "new": "inserted",
}


def test_merge_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, ledger_and_orders, tmp_path
):
    queries.compact_ledger(spark, ledger_and_orders, str(tmp_path))
    files_before = list_data_files(tmp_path / LEDGER_FOLDER)
    with stopping_at(parquet, "move_partitions"):
        queries.merge_orders_into_ledger(spark, ledger_and_orders, str(tmp_path))
    merged_df = queries.merge_orders_into_ledger(
        spark, ledger_and_orders, str(tmp_path)
    )
    assert (
        collect_as_map(merged_df, "transaction_id", "origin"),
        merged_df.count(),
    ) == (EXPECTED_MERGE_ACTIONS, len(EXPECTED_MERGE_ACTIONS))
    unchanged_partitions = {
        str(Path(file).parent)
        for file in files_before & list_data_files(tmp_path / LEDGER_FOLDER)
    }
    assert unchanged_partitions == {
        "sale_year=2024/sale_month=1",
        "sale_year=2025/sale_month=3",
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/orders/outcome=quarantine")
    assert collect_as_map(quarantine_df, "transaction_id", "status") == {
        "stays": "bad_discount"
    }


def test_merge_is_idempotent_and_ignores_stale_revisions(
    spark, ledger_and_orders, tmp_path
):
    queries.merge_orders_into_ledger(spark, ledger_and_orders, str(tmp_path))
    files_before = list_data_files(tmp_path / LEDGER_FOLDER)
    stale_dir = write_example(
        tmp_path / "older",
        order_lines=[order("moved", 1, quantity_boxes=9), order("gone", 1)],
    )
    for source_dir in (ledger_and_orders, stale_dir):
        assert (
            collect_as_map(
                queries.merge_orders_into_ledger(spark, source_dir, str(tmp_path)),
                "transaction_id",
                "origin",
            )
            == EXPECTED_MERGE_ACTIONS
        )
        assert list_data_files(tmp_path / LEDGER_FOLDER) == files_before


@pytest.mark.parametrize(
    ("source", "target", "month_of"),
    [
        ("merged", "copy", None),
        ("merged", "merged", None),
        ("in", "merged", None),
        ("in", "merged", date(2025, 12, 1)),
    ],
)
def test_compaction_preserves_merge_results(
    spark, ledger_and_orders, tmp_path, source, target, month_of
):
    def read_ledger(dir_name):
        path = str(tmp_path / dir_name / LEDGER_FOLDER)
        return (
            ledger_upkeep.get_ledger_table(
                spark, path, ledger_upkeep.MERGED_LEDGER_SCHEMA
            )
            .read()
            .toArrow()
        )

    queries.merge_orders_into_ledger(spark, ledger_and_orders, str(tmp_path / "merged"))
    expected = read_ledger("merged")
    report_df = queries.compact_ledger(
        spark, str(tmp_path / source), str(tmp_path / target), month_of
    )
    assert report_df.selectExpr("sum(rows_in)", "sum(rows_out)").first() == (
        len(EXPECTED_MERGE_ACTIONS),
        len(EXPECTED_MERGE_ACTIONS),
    )
    queries.compact_ledger(
        spark, ledger_and_orders, str(tmp_path / target), date(2025, 11, 1)
    )
    stale_dir = write_example(
        tmp_path / "older",
        order_lines=[order("moved", 1, quantity_boxes=9), order("gone", 1)],
    )
    queries.merge_orders_into_ledger(spark, stale_dir, str(tmp_path / target))
    assert_same_table(read_ledger(target), expected)


def test_ledger_restatement_preserves_amounts_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    star = Star.from_parquet(spark, awkward_dir)
    queries.restate_ledger_attributes(spark, awkward_dir, str(tmp_path))
    restated_df = Star.from_parquet(spark, str(tmp_path)).ledger
    preserved_cols = [
        name
        for name, dtype in restated_df.dtypes
        if dtype != "string" or name.endswith("_id")
    ]
    assert_same_table(
        restated_df.select(preserved_cols).toArrow(),
        star.ledger.select(preserved_cols).distinct().toArrow(),
    )
    rerun_df = ledger_upkeep.restate_attributes(
        restated_df, star.products, star.distributors
    )
    assert rerun_df.where("as_booked IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "batches", list(permutations(["update_id % 2 = 0", "update_id % 2 = 1"]))
)
def test_contract_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path, batches
):
    updates_df = read_table(spark, awkward_dir, schemas.CONTRACT_UPDATES)
    store = ContractStore(spark, str(tmp_path))
    store.create(read_table(spark, awkward_dir, schemas.CONTRACTS), buckets=3)
    with stopping_at(parquet, "move_partitions"):
        store.merge(updates_df.where(batches[0]))
    for batch_filter in (batches[1], batches[0]):
        store.merge(updates_df.where(batch_filter))
        assert_matches_sql(
            store.contracts(), queries.merge_contract_updates, awkward_dir
        )


def test_contract_store_bucket_count_scales_with_row_count(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "ROWS_PER_BUCKET", 100)
    contracts_df = read_table(spark, sample_dir, schemas.CONTRACTS)
    ContractStore(spark, str(tmp_path)).create(contracts_df)
    assert len(list(tmp_path.glob("bucket=*"))) == contracts_df.count() // 100 + 1 > 2


def test_monthly_summary_resumes_after_failure_and_skips_completed_loads(
    spark, tmp_path
):
    sales = [
        sale(1, "2023-05-01"),
        sale(2, "2023-12-30"),
        sale(3, "2023-12-31", posted_at="2024-01-01T00:00:00+00:00"),
        sale(4, "2025-02-01"),
    ]
    data_dir = write_example(tmp_path / "in", fact_transactions=sales * 2)
    ledger_df = Star.from_parquet(spark, data_dir).ledger
    summary = MonthlySummary(spark, str(tmp_path / "summary"))
    with stopping_at(parquet, "move_partitions", call=2):
        summary.refresh(ledger_df)
    assert summary.finished_loads() == [2023]
    may_files = list_data_files(f"{summary.path}/year=2023/month=5")
    assert summary.refresh(ledger_df) == [2025]
    assert summary.refresh(ledger_df) == []
    assert summary.finished_loads() == [2023, 2024, 2025]
    assert list_data_files(f"{summary.path}/year=2023/month=5") == may_files
    assert_matches_sql(summary.read(), queries.refresh_monthly_summary, data_dir)


@pytest.mark.parametrize(
    "rest", ["true", "posted_at >= '2025-07-01' OR hash(transaction_id) % 5 = 0"]
)
def test_monthly_summary_aggregates_full_year_from_partial_loads(
    spark, sample_dir, tmp_path, rest
):
    ledger_df = Star.from_parquet(spark, sample_dir).ledger
    summary = MonthlySummary(spark, str(tmp_path))
    summary.refresh(
        ledger_df.where("posted_at < '2025-07-01' AND hash(transaction_id) % 10 != 0")
    )
    summary.refresh(ledger_df.where(rest))
    files_before = list_data_files(tmp_path)
    assert summary.refresh(ledger_df.where(rest)) == []
    summary.refresh(ledger_df.where("posted_at >= '2026-01-15'"))
    assert list_data_files(tmp_path) == files_before
    assert_matches_sql(summary.read(), queries.refresh_monthly_summary, sample_dir)


def test_resumed_pipeline_matches_uninterrupted_run(spark, tmp_path):
    source_dir = write_example(tmp_path / "in")
    assert PipelineRun(spark, source_dir, str(tmp_path / "unbroken")).run() == list(
        STAGES
    )

    def write_partial_report(_reports, output_dir):
        Path(output_dir, "monthly_trend.csv").mkdir(parents=True)
        Path(output_dir, "monthly_trend.csv", "part-0.csv").write_text("year,mon")

    with stopping_at(full_run, "export_reports", damage=write_partial_report):
        PipelineRun(spark, source_dir, str(tmp_path / "resumed")).run()
    star_files = list_data_files(tmp_path / "resumed" / "star")
    assert PipelineRun(spark, source_dir, str(tmp_path / "resumed")).run() == [
        "reports",
        "dashboard",
    ]
    assert PipelineRun(spark, source_dir, str(tmp_path / "resumed")).run() == []
    assert list_data_files(tmp_path / "resumed" / "star") == star_files
    outputs = [
        "dashboard",
        *(
            f"reports/{report.name}"
            for report in (tmp_path / "unbroken" / "reports").iterdir()
        ),
    ]
    assert len(outputs) == 7
    for output in outputs:
        assert read_output_lines(tmp_path / "resumed" / output) == read_output_lines(
            tmp_path / "unbroken" / output
        )


def test_pipeline_restarts_from_first_stage_when_input_changes(spark, tmp_path):
    pipeline = PipelineRun(spark, write_example(tmp_path / "in"), str(tmp_path / "out"))
    assert pipeline.run("reports") == ["orders", "star", "reports"]
    write_example(tmp_path / "in", order_lines=[order(1)])
    assert pipeline.run("reports") == ["orders", "star", "reports"]
    assert collect_as_map(pipeline.quarterly_report(), "year", "transactions") == {
        2026: 1
    }
