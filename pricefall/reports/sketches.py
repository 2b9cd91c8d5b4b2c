"""Approximate aggregations using fixed-size mergeable sketches, where exact results would shuffle most of the ledger."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, date_format, explode, expr, hll_sketch_agg, lit

# Pre-aggregate sketches into this many groups so that no single task merges one from every input split.
_MERGE_GROUPS = 256


def monthly_reach_sketches(ledger: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of distributor IDs per family and month.

    With 14 precision bits, a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return (
        ledger.where("distributor_id IS NOT NULL")
        .groupBy("family", expr("trunc(transaction_date, 'month') AS month_start"))
        .agg(
            expr("count(*) AS txn_count"),
            hll_sketch_agg("distributor_id", precision_bits).alias("buyers"),
        )
    )


def distributor_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct distributors per family by month, quarter and year, using only the monthly sketches."""
    periods = array(
        *(date_format("month_start", fmt) for fmt in ("yyyy-MM", "yyyy-'Q'Q", "yyyy"))
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("family", "period")
        .agg(
            expr("sum(txn_count) AS txn_count"),
            expr("hll_sketch_estimate(hll_union_agg(buyers)) AS distributors"),
        )
    )


def frequent_distributor_products(
    ledger: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the most frequent distributor-product pairs as candidates for negotiated pricing.

    Among ledger rows with a distributor, every pair with a share of at least ``min_share`` is reported, and
    none with less than half of that. A frequent-items sketch with 10 / ``min_share`` counters never
    underestimates a share, and overestimates it by less than half of ``min_share``.
    """
    num_counters = ceil(10 / min_share)
    pair_key_expr = "concat(length(distributor_id), ':', distributor_id, product_id)"
    merged_sketch = (
        ledger.where("distributor_id IS NOT NULL")
        .selectExpr(
            f"{pair_key_expr} AS pair",
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS total_rows"),
            expr(f"approx_top_k_accumulate(pair, {num_counters}) AS sketch"),
        )
        .groupBy(lit("ledger"))
        .agg(
            expr("sum(total_rows) AS total_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (pair, est_rows)",
        )
        .where(f"est_rows >= {min_share}BD * total_rows")
        .selectExpr(
            "*",
            "int(substring_index(pair, ':', 1)) AS id_length",
            "substr(pair, instr(pair, ':') + 1) AS ids",
        )
        .selectExpr(
            "left(ids, id_length) AS distributor_id",
            "substr(ids, id_length + 1) AS product_id",
            "est_rows",
            "total_rows",
        )
    )
