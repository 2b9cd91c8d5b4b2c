"""Streaming jobs on the order feed: pricing, the live order book and discount alerts.

Each job stores its tables and checkpoint under ``output_dir``. Dimensions are reloaded for every micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from pricefall import policy
from pricefall.functions.calendar import MONTH, YEAR
from pricefall.functions.ratings import DiscountRanges, discount_ceiling
from pricefall.operators.orders import IS_VALID, price_orders, validate_orders
from pricefall.sources import files
from pricefall.sources.parquet import (
    PartitionedTable,
    choose_bucket_count,
    bucket_sql,
    read_folder,
)
from pricefall.sources.schemas import (
    BUILT_LEDGER,
    INT,
    LONG,
    ORDER_LINES,
    RATE,
    TEXT,
    columns,
)
from pricefall.sources.star import Star
from pricefall.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    RunningStream,
    Trigger,
    append_batch,
    computed,
    deduplicate_stream,
    start,
)

_REVISION_KEYS = ["transaction_id", "revision"]
_ORDER_DETAIL_COLUMNS = (
    "transaction_date",
    "product_id",
    "distributor_id",
    "quantity_boxes",
)
_BOOK_PARTITION_COLUMNS = ("year", "month", "bucket")
_IN_SYNC_MARKER = "in step with the book"

# Sentinel bucket for superseded orders. It is never committed to the order book, so its rows stay in staging.
_SUPERSEDED_BUCKET = -1

ORDER_BOOK_SCHEMA = columns(
    *ORDER_LINES.pick(*_REVISION_KEYS, *_ORDER_DETAIL_COLUMNS),
    year=INT,
    month=INT,
    bucket=INT,
)
BOOK_TOTALS_SCHEMA = columns(
    product_id=TEXT,
    year=INT,
    month=INT,
    bucket=INT,
    orders=LONG,
    boxes=LONG,
    revised_orders=LONG,
)
ALERT_SCHEMA = columns(
    *ORDER_LINES.pick(*_REVISION_KEYS, "distributor_id"),
    tier=TEXT,
    discount_pct=RATE,
    max_discount=RATE,
    excess_discount=RATE,
)


def start_order_pricing_stream(
    orders_df: DataFrame,
    star: Star,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> RunningStream:
    """Deduplicate order revisions, appending valid ones to the ``priced`` log and invalid ones to ``quarantine``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed(
            validate_orders(batch_df, star.products, star.distributors), eager=False
        ) as validated_df:
            # Write the quarantine first: it has no join that Spark could skip, so it materializes the whole batch.
            invalid_df = validated_df.where(f"NOT {IS_VALID}").selectExpr(
                *ORDER_LINES.columns, "status"
            )
            append_batch(invalid_df, f"{output_dir}/quarantine", batch_id)
            append_batch(
                price_orders(validated_df, star.promotions),
                f"{output_dir}/priced",
                batch_id,
            )

    query = start(
        deduplicate_stream(ORDER_LINES.require(orders_df)),
        write_batch,
        output_dir,
        trigger,
    )
    return RunningStream(
        query,
        partial(read_folder, star.spark, f"{output_dir}/priced", BUILT_LEDGER.schema),
    )


def start_order_book_stream(
    orders_df: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    orders_per_month: int = 0,
) -> RunningStream:
    """Maintain open orders in ``book`` and per-product sums in ``totals``, both partitioned by month and bucket.

    The state holds each order's highest revision, including cancellations, and every month it has appeared in.
    This identifies the partitions to rewrite without scanning the order book. The number of buckets per month
    is fixed on the first run, based on the expected ``orders_per_month``.

    Totals are updated incrementally from inserted and removed orders, so a batch reads its partitions once. They
    are recomputed from the order book only after a failure between the two writes.
    """
    spark = orders_df.sparkSession
    buckets_marker = f"{output_dir}/book/_buckets"
    totals_marker = f"{output_dir}/totals/_status"
    if files.read_marker(spark, buckets_marker) is None:
        files.write_note(spark, totals_marker, _IN_SYNC_MARKER)
        files.write_note(
            spark, buckets_marker, str(choose_bucket_count(orders_per_month))
        )
    bucket_expr = bucket_sql(
        "transaction_id", int(files.read_marker(spark, buckets_marker))
    )
    order_book = PartitionedTable(
        spark, f"{output_dir}/book", ORDER_BOOK_SCHEMA, _BOOK_PARTITION_COLUMNS
    )
    totals = PartitionedTable(
        spark, f"{output_dir}/totals", BOOK_TOTALS_SCHEMA, _BOOK_PARTITION_COLUMNS
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        order_book.recover()
        totals.recover()
        totals_in_sync = files.read_marker(spark, totals_marker) == _IN_SYNC_MARKER
        with computed(batch_df, eager=False) as changes_df:
            affected_partitions = order_book.partitions_of(
                changes_df.selectExpr("inline(months)", bucket_expr)
            )
            open_orders_df = changes_df.selectExpr("transaction_id", "newest.*").where(
                "quantity_boxes > 0"
            )
            upserts_df = open_orders_df.selectExpr("*", YEAR, MONTH, bucket_expr)
            files.write_note(spark, totals_marker, "")
            order_book.replace(
                affected_partitions,
                _mark_superseded_orders(
                    order_book.read(affected_partitions), changes_df
                ).unionByName(upserts_df),
            )
            if totals_in_sync:
                superseded_df = (
                    order_book.left_aside().drop("bucket").selectExpr("*", bucket_expr)
                )
                counts_df = (
                    totals.read(affected_partitions)
                    .unionByName(_to_signed_deltas(upserts_df))
                    .unionByName(_to_signed_deltas(superseded_df, -1))
                )
            else:
                counts_df = _to_signed_deltas(order_book.read(affected_partitions))
            totals.replace(
                affected_partitions,
                _sum_deltas(counts_df, *_BOOK_PARTITION_COLUMNS).where("orders > 0"),
            )
            files.write_note(spark, totals_marker, _IN_SYNC_MARKER)

    def read_monthly_totals() -> DataFrame:
        return _sum_deltas(totals.read(), "year", "month")

    latest_orders_df = orders_df.groupBy("transaction_id").agg(
        F.max(struct("revision", *_ORDER_DETAIL_COLUMNS)).alias("newest"),
        expr(f"collect_set(struct({YEAR}, {MONTH})) AS months"),
    )
    return RunningStream(
        start(latest_orders_df, write_batch, output_dir, trigger), read_monthly_totals
    )


def start_discount_alerts_stream(
    orders_df: DataFrame,
    star: Star,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ranges: DiscountRanges = policy.TIER_DISCOUNT_RANGES,
) -> RunningStream:
    """Append one row to ``alerts`` for each revision whose discount exceeds the ceiling for the distributor's tier."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df) as materialized_df:
            alerts_df = (
                materialized_df.join(star.distributors, "distributor_id")
                .withColumn("max_discount", discount_ceiling("tier", ranges))
                .selectExpr("*", "discount_pct - max_discount AS excess_discount")
                .where("excess_discount > 0")
            )
            append_batch(alerts_df.to(ALERT_SCHEMA), f"{output_dir}/alerts", batch_id)

    lowest_ceiling = min(ceiling for _, ceiling in ranges.values())
    candidates_df = orders_df.where(
        f"quantity_boxes > 0 AND discount_pct > {lowest_ceiling} AND distributor_id IS NOT NULL"
    )
    query = start(
        deduplicate_stream(
            candidates_df.select(*_REVISION_KEYS, "distributor_id", "discount_pct")
        ),
        write_batch,
        output_dir,
        trigger,
    )
    return RunningStream(
        query, partial(read_folder, star.spark, f"{output_dir}/alerts", ALERT_SCHEMA)
    )


def _mark_superseded_orders(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the existing orders, with those that appear in ``changes_df`` assigned to ``_SUPERSEDED_BUCKET``."""
    changed_ids_df = changes_df.selectExpr("transaction_id AS outdated_id")
    return (
        existing_df.join(changed_ids_df, expr("transaction_id = outdated_id"), "left")
        .withColumn(
            "bucket", expr(f"if(outdated_id IS NULL, bucket, {_SUPERSEDED_BUCKET})")
        )
        .drop("outdated_id")
    )


def _to_signed_deltas(open_orders_df: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each order to a delta for the totals. A ``sign`` of -1 retracts the order."""
    return open_orders_df.selectExpr(
        "product_id",
        *_BOOK_PARTITION_COLUMNS,
        f"{sign} AS orders",
        f"{sign} * quantity_boxes AS boxes",
        f"if(revision > 1, {sign}, 0) AS revised_orders",
    )


def _sum_deltas(counts_df: DataFrame, *group_columns: str) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("orders", "boxes", "revised_orders")
    )
    return counts_df.groupBy("product_id", *group_columns).agg(*sum_exprs)
