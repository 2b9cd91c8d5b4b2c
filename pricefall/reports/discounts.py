"""Discount reports: discount distribution and compliance with tier ranges and contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricefall import policy
from pricefall.functions.calendar import QUARTER, YEAR
from pricefall.functions.exact import percent, ratio
from pricefall.functions.measures import MEAN_DISCOUNT, MEAN_MARGIN
from pricefall.functions.ratings import (
    DiscountRanges,
    discount_band,
    discount_ceiling,
    discount_floor,
)
from pricefall.operators.contracts import get_latest_contracts
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.histograms import build_cumulative_histogram, percentile
from pricefall.operators.tallies import (
    aggregate_measures,
    measure_aggregates,
    with_total,
)


def discount_distribution(
    ledger: DataFrame, edges: Sequence[int] = policy.DISCOUNT_BAND_EDGES
) -> DataFrame:
    """Aggregate sales, revenue and margin by discount band, sorted by label. Null discounts go in the highest band."""
    band = discount_band("discount_pct", edges).alias("discount_band")
    return (
        with_total(
            aggregate_measures(
                ledger,
                band,
                only=["txn_count", "net_revenue", "margin_sum", "margin_count"],
            )
        )
        .select(
            "discount_band",
            "txn_count",
            percent(ratio("txn_count", "total.txn_count")).alias("pct_of_total"),
            expr("round(net_revenue) AS net_revenue"),
            percent(MEAN_MARGIN).alias("avg_margin_pct"),
        )
        .orderBy("discount_band")
    )


def discount_percentiles(
    ledger: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute discount percentiles per quarter and tier to show when the tail drifts past the allowed range.

    Discounts have low cardinality, so an exact histogram is smaller than a quantile sketch would be.
    """
    keys = ["year", "quarter", "distributor_tier"]
    discounts = ledger.where("discount_pct IS NOT NULL").selectExpr(
        YEAR, QUARTER, "distributor_tier", "discount_pct"
    )
    return (
        build_cumulative_histogram(discounts, keys, "discount_pct")
        .groupBy(keys)
        .agg(
            expr("sum(txn_count) AS txn_count"),
            *(percentile("discount_pct", pct).alias(f"p{pct}") for pct in percentiles),
            expr("max(discount_pct) AS max_discount"),
        )
    )


def discount_compliance(
    ledger: DataFrame,
    contracts: DataFrame,
    ranges: DiscountRanges = policy.TIER_DISCOUNT_RANGES,
) -> DataFrame:
    """Count each distributor's sales below, within and above the discount range of the tier they were booked in.

    Also compare the distributor's mean discount with the discount in its latest contract.
    """
    tier_bounds = {
        "lowest": discount_floor("distributor_tier", ranges),
        "highest": discount_ceiling("distributor_tier", ranges),
    }
    counts = (
        ledger.where("distributor_id IS NOT NULL")
        .withColumns(tier_bounds)
        .groupBy("distributor_id")
        .agg(
            expr("count_if(discount_pct < lowest) AS below_range"),
            expr(
                "count_if(discount_pct >= lowest AND discount_pct <= highest) AS within_range"
            ),
            expr("count_if(discount_pct > highest) AS above_range"),
            *measure_aggregates(["txn_count", "discount_sum", "discount_count"]),
        )
    )
    return counts.join(
        get_latest_contracts(contracts), "distributor_id", "left"
    ).select(
        "distributor_id",
        "below_range",
        "within_range",
        "above_range",
        expr("txn_count - below_range - within_range - above_range AS unrated"),
        MEAN_DISCOUNT.value().alias("avg_discount"),
        "contracted_discount",
        (MEAN_DISCOUNT - "contracted_discount").value().alias("discount_gap"),
    )


def discount_ceiling_recovery(
    ledger: DataFrame, ranges: DiscountRanges = policy.TIER_DISCOUNT_RANGES
) -> DataFrame:
    """Compute the revenue recoverable by capping each discount at its tier's ceiling.

    Sales are deduplicated and returns are excluded. Free goods are a separate business decision, so their list
    value is reported separately.
    """
    excess_discount = col("discount_pct") - discount_ceiling("distributor_tier", ranges)
    over_ceiling = ledger.withColumn("excess", excess_discount).where(
        "excess > 0 AND total_lenses > 0"
    )
    sales = deduplicate_sales(
        over_ceiling,
        YEAR,
        "distributor_tier",
        "family",
        "gross_revenue",
        "discount_pct",
        "excess",
    )
    return sales.groupBy("year", "distributor_tier", "family").agg(
        expr("count_if(discount_pct < 1) AS sales_over_ceiling"),
        expr(
            "sum(if(discount_pct < 1, gross_revenue * excess, 0)) AS recoverable_revenue"
        ),
        expr("count_if(discount_pct >= 1) AS free_sales"),
        expr("sum(if(discount_pct >= 1, gross_revenue, 0)) AS free_goods_value"),
    )
