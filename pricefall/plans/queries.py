"""Batch job entry points, exposed as queries over a data directory.

Each job writes to ``output_dir``, by default a new directory under ``spark.checkpoint.dir``, and returns its
output, or a summary of it, with decimals cast to doubles. Ingestion jobs read files from ``csv_dir`` if it is
given, and otherwise read the raw CSV line tables in ``data_dir``.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from pricefall.functions.exact import cast_decimals_to_double
from pricefall.operators.digest import LedgerDigest
from pricefall.plans import (
    contract_upkeep,
    csv_loads,
    exports,
    ledger_upkeep,
    order_intake,
    star_build,
)
from pricefall.plans.full_run import PipelineRun
from pricefall.plans.monthly_summary import MonthlySummary
from pricefall.reports.audits import dataset_profile
from pricefall.session import run_concurrently
from pricefall.sources import files, schemas
from pricefall.sources.csv_lines import read_folder_lines, normalize_table_lines
from pricefall.sources.parquet import read_validated_table, read_table, save, table_path
from pricefall.sources.scratch import new_scratch_path, create_scratch_dir
from pricefall.sources.star import Star


def validate_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the raw order feed into clean, quarantined and retired revisions, and return the status of each."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "validation")
    star = Star.from_parquet(spark, data_dir)
    order_lines = read_validated_table(spark, data_dir, schemas.ORDER_LINES)
    revisions = order_intake.validate_revisions(
        order_lines, star.products, star.distributors
    )
    saved_revisions = order_intake.write_orders_by_outcome(
        revisions, f"{target_dir}/orders"
    )
    return saved_revisions.selectExpr("transaction_id", "revision", "status", "copies")


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price the latest orders, write them with the dimensions as a star schema, and return its ledger."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "star")
    dimensions = Star.from_parquet(spark, data_dir)
    star_build.write_star(
        _write_latest_orders(dimensions, data_dir, target_dir), dimensions, target_dir
    )
    ledger = read_table(spark, target_dir, schemas.BUILT_LEDGER)
    return cast_decimals_to_double(
        ledger.selectExpr(*schemas.SALE_SCHEMA.names, "year", "eligible_promo_id")
    )


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the orders, star, reports and dashboard stages, and return the quarterly summary."""
    pipeline = PipelineRun(
        spark, data_dir, output_dir or new_scratch_path(spark, "full-run")
    )
    pipeline.run()
    report_columns = (
        "year",
        "quarter",
        "transactions",
        "total_lenses",
        "net_revenue",
        "rebate_spend",
        "asp",
    )
    return cast_decimals_to_double(
        pipeline.quarterly_report().selectExpr(*report_columns)
    )


def load_fact_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Incrementally load ledger CSV files into the archive, and return all its accepted and rejected lines."""
    archive = csv_loads.LedgerArchive(
        spark, _resolve_output_dir(spark, data_dir, output_dir, "archive")
    )
    archive.load(_read_ledger_lines(spark, data_dir, csv_dir))
    status_exprs = (
        "file_name",
        "reason IS NULL AS accepted",
        "line_text AS rejected_line",
    )
    return cast_decimals_to_double(
        archive.records().selectExpr(*status_exprs, *schemas.SALE_SCHEMA.names)
    )


def load_dimension_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the five dimension files, and return the rejected lines and the key fields of the accepted records."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "dimensions")
    quarantine = csv_loads.load_dimensions(
        _read_dimension_lines(spark, data_dir, csv_dir), target_dir
    )
    rejected_df = quarantine.selectExpr(
        "file_name", "false AS accepted", "line_text AS rejected_line"
    )
    accepted_dfs = (
        _select_key_fields(read_table(spark, target_dir, table), table)
        for table in schemas.DIMENSIONS
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        accepted_dfs,
        rejected_df,
    )


def import_csv_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Import ledger and dimension CSV files into a data directory usable by all reports, and return its profile."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "imported-star")
    lines = (
        _read_ledger_lines(spark, data_dir, csv_dir),
        _read_dimension_lines(spark, data_dir, csv_dir),
    )
    return cast_decimals_to_double(
        dataset_profile(csv_loads.import_star(*lines, target_dir))
    )


def export_star_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, read it back, and return control totals for every column."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "star-csv")
    return exports.compute_control_totals(
        Star.from_parquet(spark, data_dir).export_csv(target_dir)
    )


def run_sql_analyses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    analysis: str | None = None,
) -> DataFrame:
    """Register the star schema as SQL views, then run and save all ten standard analyses, or only ``analysis``."""
    Star.from_parquet(spark, data_dir).register_views()
    names = [analysis] if analysis else exports.STANDARD_ANALYSES
    return exports.save_analyses(
        Star.from_catalog(spark),
        output_dir or new_scratch_path(spark, "analyses"),
        names,
    )


def export_summary_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Export the six summary reports as CSV, and return the row count and net revenue of each.

    Reports are computed from the star schema CSV files in ``csv_dir``. Without ``csv_dir``, the tables in
    ``data_dir`` are first exported to a scratch directory and read from there.
    """
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "reports")
    if csv_dir:
        star = Star.from_csv(spark, csv_dir)
    else:
        required_tables = (schemas.LEDGER, *exports.REPORT_DIMENSIONS)
        star = Star.from_parquet(spark, data_dir).export_csv(
            create_scratch_dir(spark), required_tables
        )
    exported = exports.export_reports(
        exports.build_summary_reports(LedgerDigest.of(star.ledger), star),
        f"{target_dir}/reports",
    )
    agg_exprs = (
        "count(*) AS row_count",
        "double(coalesce(sum(net_revenue), 0)) AS net_revenue",
    )
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS report", *agg_exprs)
            for name, df in exported.items()
        ),
    )


def report_csv_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build and export the six reports directly from raw CSV files, and return each row's revenue and key metric.

    Malformed lines go to ``ledger/outcome=rejected`` and ``dimensions/quarantine``. A rerun overwrites all output.
    """
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "archive-reports")
    ledger_lines = _read_ledger_lines(spark, data_dir, csv_dir)
    dimension_lines = _read_dimension_lines(spark, data_dir, csv_dir)
    csv_loads.require_files(ledger_lines, dimension_lines, exports.REPORT_DIMENSIONS)
    digest, _ = run_concurrently(
        spark,
        lambda: LedgerDigest.of(
            csv_loads.file_ledger_lines(ledger_lines, f"{target_dir}/ledger")
        ),
        lambda: csv_loads.load_dimensions(
            dimension_lines, f"{target_dir}/dimensions", unique_ids=True
        ),
    )
    reports = exports.build_summary_reports(
        digest, Star.from_parquet(spark, f"{target_dir}/dimensions")
    )
    return exports.union_key_metrics(
        exports.export_reports(reports, f"{target_dir}/reports")
    )


def compact_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month_of: date | None = None,
) -> DataFrame:
    """Deduplicate and compact the ledger into monthly partitions, and return before and after statistics for each.

    With ``month_of``, only the partition containing that date is rewritten. A ledger already partitioned by
    month can be compacted in place by passing ``data_dir`` as ``output_dir``. If orders were merged into the
    ledger in ``output_dir``, that ledger is compacted instead, so merged orders are never lost.
    """
    source = table_path(data_dir, schemas.LEDGER)
    target = table_path(output_dir or new_scratch_path(spark, "ledger"), schemas.LEDGER)
    months = [(month_of.year, month_of.month)] if month_of else None
    return cast_decimals_to_double(
        ledger_upkeep.compact_stored_ledger(spark, source, target, months)
    )


def merge_orders_into_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected and cancelled orders into the ledger table, creating it on the first run."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "ledger")
    star = Star.from_parquet(spark, data_dir)
    path = table_path(target_dir, schemas.LEDGER)
    if not ledger_upkeep.get_ledger_table(spark, path).was_created():
        ledger_upkeep.compact(star.ledger, path)
    table = ledger_upkeep.merge_orders(
        spark, path, _write_latest_orders(star, data_dir, target_dir), star.promotions
    )
    sale_columns = (
        "transaction_date",
        "product_id",
        "distributor_id",
        "total_lenses",
        "net_revenue",
        "rebate_amount",
    )
    return cast_decimals_to_double(
        table.read().selectExpr(
            "transaction_id", "coalesce(origin, 'kept') AS origin", *sale_columns
        )
    )


def restate_ledger_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger with current product and distributor attributes, and return the change log."""
    star = Star.from_parquet(spark, data_dir)
    restated = ledger_upkeep.restate_attributes(
        star.ledger, star.products, star.distributors
    )
    return ledger_upkeep.write_restated(
        restated, output_dir or new_scratch_path(spark, "restated")
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly summary table with new ledger sales, and return the summary."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "summary")
    summary = MonthlySummary(spark, f"{target_dir}/monthly_summary")
    summary.refresh(Star.from_parquet(spark, data_dir).ledger)
    return cast_decimals_to_double(summary.read())


def merge_contract_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge amendments, renewals and withdrawals into the contract store, creating it on the first run."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "contracts")
    store = contract_upkeep.ContractStore(spark, f"{target_dir}/contracts")
    if not store.exists():
        store.create(read_table(spark, data_dir, schemas.CONTRACTS), buckets)
    store.merge(read_table(spark, data_dir, schemas.CONTRACT_UPDATES))
    return cast_decimals_to_double(store.contracts())


def contract_term_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each contract's terms with the interval during which it was the current record."""
    target_dir = _resolve_output_dir(spark, data_dir, output_dir, "contracts")
    history = contract_upkeep.build_contract_history(
        read_table(spark, data_dir, schemas.CONTRACTS),
        read_table(spark, data_dir, schemas.CONTRACT_UPDATES),
    )
    return cast_decimals_to_double(save(history, f"{target_dir}/contract_history"))


def _resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir``, defaulting to a new scratch path.

    It must differ from ``data_dir`` because Spark clears the target table before reading the job's input.
    """
    if output_dir and files.qualify_path(spark, output_dir) == files.qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            f"Writing to {output_dir} would replace the input tables. Choose another output_dir."
        )
    return output_dir or new_scratch_path(spark, job_name)


def _read_ledger_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    if csv_dir:
        return read_folder_lines(spark, csv_dir, "fact_*.csv", [schemas.LEDGER])
    return normalize_table_lines(read_table(spark, data_dir, schemas.LEDGER_CSV_LINES))


def _read_dimension_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    if csv_dir:
        return read_folder_lines(spark, csv_dir, "dim_*.csv", schemas.DIMENSIONS)
    return normalize_table_lines(
        read_table(spark, data_dir, schemas.DIMENSION_CSV_LINES)
    )


def _write_latest_orders(star: Star, data_dir: str, output_dir: str) -> DataFrame:
    order_lines = read_validated_table(star.spark, data_dir, schemas.ORDER_LINES)
    return order_intake.write_orders_by_outcome(
        order_intake.validate_latest_orders(order_lines, star), f"{output_dir}/orders"
    )


def _select_key_fields(records: DataFrame, table: schemas.Table) -> DataFrame:
    """Select a dimension's key and first decimal column, plus its dates and eligible families where present."""
    amount_column = next(
        field.name for field in table.schema if isinstance(field.dataType, DecimalType)
    )
    optional_exprs = {
        "start_date": "start_date",
        "end_date": "end_date",
        "eligible_families": "array_join(eligible_families, '|') AS families",
    }
    return records.selectExpr(
        f"'{table.name}.csv' AS file_name",
        "true AS accepted",
        f"{table.columns[0]} AS record_key",
        f"double({amount_column}) AS amount",
        *(expr for name, expr in optional_exprs.items() if name in table.columns),
    )
