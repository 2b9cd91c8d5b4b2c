"""Ledger table maintenance: compaction, order merges and restatement of dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricefall.operators.month_slices import deduplicate_by_month, left_join_by_month
from pricefall.operators.orders import IS_VALID, price_orders
from pricefall.operators.periods import SALE_PARTITION_COLUMNS, with_sale_period
from pricefall.operators.tallies import measure_aggregates
from pricefall.sources import files
from pricefall.sources.parquet import (
    Partition,
    PartitionedTable,
    read_folder,
    save,
    table_path,
)
from pricefall.sources.schemas import BUILT_LEDGER, INT, LEDGER, TEXT, columns
from pricefall.sources.scratch import materialize

# ``origin`` is 'inserted' or 'updated' for a merged order, and null for a sale unchanged since the initial load.
MERGED_LEDGER_SCHEMA = columns(*BUILT_LEDGER.schema, origin=TEXT)

# Merge metadata in the ledger directory: a marker that orders were merged, and a log of cancelled revisions.
_MERGE_MARKER_PATH = "_orders/merged"
_CANCELLATION_LOG_PATH = "_orders/cancelled"

# Denormalized ledger columns, mapped to their source columns in the dimension tables.
_PRODUCT_ATTRIBUTES = {
    name: name for name in ("product_name", "family", "lens_type", "replacement")
}
_DISTRIBUTOR_ATTRIBUTES = {
    "distributor_name": "distributor_name",
    "distributor_tier": "tier",
    "region": "region",
}
_ATTRIBUTES = (*_PRODUCT_ATTRIBUTES, *_DISTRIBUTOR_ATTRIBUTES)


def get_ledger_table(
    spark: SparkSession, path: str, schema: StructType = LEDGER.schema
) -> PartitionedTable:
    """Return the ledger table at ``path``, partitioned by sale year and month."""
    return PartitionedTable(
        spark,
        path,
        columns(*schema, **dict.fromkeys(SALE_PARTITION_COLUMNS, INT)),
        SALE_PARTITION_COLUMNS,
    )


def compact(
    ledger: DataFrame, path: str, months: Sequence[Partition] | None = None
) -> PartitionedTable:
    """Deduplicate the ledger and write it to ``path`` in a few files per monthly partition, preserving all columns.

    If ``months`` is given as (year, month) pairs, only those partitions are rewritten and ``ledger`` may be the
    table at ``path``. ``ledger`` is scanned several times and should be a materialized table.
    """
    table = get_ledger_table(
        ledger.sparkSession, path, ledger.drop(*SALE_PARTITION_COLUMNS).schema
    )
    sales = (
        ledger
        if set(SALE_PARTITION_COLUMNS) <= set(ledger.columns)
        else with_sale_period(ledger)
    )
    if months is None:
        table.overwrite(deduplicate_by_month(sales), laid_out=True)
    else:
        table.replace(
            months,
            deduplicate_by_month(_filter_by_months(sales, months)),
            laid_out=True,
        )
    return table


def _filter_by_months(sales: DataFrame, months: Sequence[Partition]) -> DataFrame:
    return sales.where(
        F.expr("100 * sale_year + sale_month").isin(
            [100 * year + month for year, month in months]
        )
    )


def compact_stored_ledger(
    spark: SparkSession, source: str, target: str, months: Sequence[Partition] | None
) -> DataFrame:
    """Compact the ledger at ``source`` into ``target``, preserving merge state, and return a compaction report.

    If the target contains merged orders that the source cannot have, it is treated as newer and compacted in place.
    """
    for path in (source, target):
        get_ledger_table(spark, path).recover()
    in_place = files.qualify_path(spark, source) == files.qualify_path(spark, target)
    if in_place and not get_ledger_table(spark, target).was_created():
        raise ValueError(
            f"Writing to {target} would replace the input, which is not laid out by month yet."
        )
    has_merged_orders = {
        path: files.exists(spark, f"{path}/{_CANCELLATION_LOG_PATH}")
        for path in (source, target)
    }
    if files.exists(spark, f"{target}/{_MERGE_MARKER_PATH}") or (
        has_merged_orders[target] and not has_merged_orders[source]
    ):
        source, in_place = target, True
    ledger = _read_with_merged_schema(spark, source)
    input_counts = materialize(
        with_sale_period(ledger)
        .groupBy(*SALE_PARTITION_COLUMNS)
        .agg(F.expr("count(*) AS rows_in"))
    )
    if in_place:
        months = months or get_ledger_table(spark, target).partitions_of(input_counts)
    table = compact(ledger, target, months)
    if not in_place and has_merged_orders[source]:
        save(
            spark.read.parquet(f"{source}/{_CANCELLATION_LOG_PATH}"),
            f"{target}/{_CANCELLATION_LOG_PATH}",
        )
    return _build_compaction_report(input_counts, table.read())


def _read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger with schema merging, since partitions with merged orders have additional columns."""
    base_ledger = spark.read.schema(LEDGER.schema).parquet(path)
    return (
        base_ledger
        if base_ledger.isEmpty()
        else spark.read.parquet(path, mergeSchema=True)
    )


def _build_compaction_report(
    input_counts: DataFrame, compacted: DataFrame
) -> DataFrame:
    """Return monthly row counts before and after compaction, with control totals for the output."""
    output_totals = compacted.groupBy(*SALE_PARTITION_COLUMNS).agg(
        F.expr("count(*) AS rows_out"),
        *measure_aggregates(["total_lenses", "net_revenue"]),
        F.expr("min(transaction_date) AS first_date"),
        F.expr("max(transaction_date) AS last_date"),
    )
    return input_counts.join(
        output_totals, list(SALE_PARTITION_COLUMNS)
    ).withColumnsRenamed({"sale_year": "year", "sale_month": "month"})


def merge_orders(
    spark: SparkSession, path: str, validated_orders: DataFrame, promotions: DataFrame
) -> PartitionedTable:
    """Merge the latest validated orders into the ledger at ``path``.

    Valid orders are upserted and cancelled orders are deleted. Only the affected monthly partitions are
    rewritten; the others are scanned just for IDs. The revisions of merged sales and cancellations are
    tracked, so replaying the same or an older revision is a no-op. ``validated_orders`` is scanned
    several times and should be a materialized table.
    """
    table = get_ledger_table(spark, path, MERGED_LEDGER_SCHEMA)
    table.recover()
    files.write_note(spark, f"{path}/{_MERGE_MARKER_PATH}")
    orders = validated_orders.where("status IN ('valid', 'cancelled')")
    outdated_sql = "revision IS NULL OR revision < offered AS outdated"
    # Take the partition from the stored sale and the date from the order, which may move the sale to another month.
    matched = materialize(
        table.read()
        .drop("transaction_date")
        .join(
            orders.selectExpr(
                "transaction_id", "transaction_date", "revision AS offered"
            ),
            "transaction_id",
        )
        .selectExpr(
            "transaction_id",
            "transaction_date",
            "origin",
            *SALE_PARTITION_COLUMNS,
            outdated_sql,
        )
    )
    superseded = matched.where("outdated").drop("transaction_date", "origin")
    incoming = with_sale_period(
        _log_and_apply_cancellations(orders, f"{path}/{_CANCELLATION_LOG_PATH}")
    )
    months = table.partitions_of(
        superseded,
        incoming.join(matched.where("NOT outdated"), "transaction_id", "left_anti"),
    )
    unchanged = (
        left_join_by_month(table.read(months), superseded)
        .where("outdated IS NULL")
        .drop("outdated")
    )
    upserts = (
        left_join_by_month(
            _filter_by_months(incoming, months),
            with_sale_period(matched).drop("transaction_date"),
        )
        .where("outdated IS NOT FALSE")
        .withColumn(
            "origin", F.expr("if(outdated, coalesce(origin, 'updated'), 'inserted')")
        )
    )
    # Pricing widens rows, so it runs after the shuffle. It preserves partitioning as long as promotions are broadcast.
    priced_upserts = with_sale_period(price_orders(upserts, promotions, "origin"))
    table.replace(months, unchanged.unionByName(priced_upserts), laid_out=True)
    return table


def restate_attributes(
    ledger: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Deduplicate sales and apply the current product and distributor attributes.

    IDs with no dimension match retain their existing attributes. The ``as_booked`` struct holds the previous
    attributes of changed sales and is null for unchanged ones.
    """
    sales = ledger.distinct()
    joined, restated_exprs = sales, {}
    for dimension, join_key, attributes in (
        (products, "product_id", _PRODUCT_ATTRIBUTES),
        (distributors, "distributor_id", _DISTRIBUTOR_ATTRIBUTES),
    ):
        current_exprs = (
            f"{source} AS current_{name}" for name, source in attributes.items()
        )
        joined = joined.join(
            dimension.selectExpr(join_key, f"true AS has_{join_key}", *current_exprs),
            join_key,
            "left",
        )
        restated_exprs |= {
            name: f"if(has_{join_key}, current_{name}, {name})" for name in attributes
        }
    unchanged_sql = " AND ".join(
        f"{name} <=> {expr}" for name, expr in restated_exprs.items()
    )
    return joined.selectExpr(
        *(f"{restated_exprs.get(name, name)} AS {name}" for name in sales.columns),
        f"if({unchanged_sql}, NULL, struct({', '.join(_ATTRIBUTES)})) AS as_booked",
    )


def write_restated(restated: DataFrame, output_dir: str) -> DataFrame:
    """Write the restated ledger and an attribute change log derived from it, and return the saved log."""
    changed = save(restated, table_path(output_dir, LEDGER)).where(
        "as_booked IS NOT NULL"
    )
    stack_args = ", ".join(
        f"'{name}', as_booked.{name}, {name}" for name in _ATTRIBUTES
    )
    unpivot_sql = (
        f"stack({len(_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)"
    )
    change_log = changed.selectExpr("transaction_id", unpivot_sql).where(
        "old_value IS DISTINCT FROM new_value"
    )
    return save(change_log, f"{output_dir}/attribute_changes")


def _log_and_apply_cancellations(orders: DataFrame, log_path: str) -> DataFrame:
    """Append new cancellations to the log, and return the valid orders not superseded by a logged cancellation."""
    cancellations = orders.where("status = 'cancelled'").selectExpr(
        "transaction_id AS id", "revision AS cancelled_by"
    )
    logged = read_folder(orders.sparkSession, log_path, cancellations.schema)
    cancellations.join(logged, logged.columns, "left_anti").write.parquet(
        log_path, mode="append"
    )
    return orders.where(IS_VALID).join(
        logged, F.expr("transaction_id = id AND revision < cancelled_by"), "left_anti"
    )
