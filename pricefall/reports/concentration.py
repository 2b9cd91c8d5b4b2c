"""Revenue concentration across distributors, measured by the Herfindahl-Hirschman index (HHI)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricefall.functions.calendar import QUARTER, YEAR
from pricefall.functions.exact import as_ratio, percent, ratio
from pricefall.functions.measures import REVENUE_SHARE
from pricefall.functions.ratings import HHI_POINTS, concentration_level
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.tallies import aggregate_measures, with_total
from pricefall.reports.channel import BOOKED_DISTRIBUTOR_COLUMNS

# Ratios over the output columns of :func:`aggregate_market_concentration`.
SQUARED_SHARES = ratio("squared_revenue", "net_revenue * net_revenue")
TOP_SHARE = ratio("top_revenue", "net_revenue")


def aggregate_market_concentration(
    member_totals: DataFrame, market_keys: list[str], member_column: str
) -> DataFrame:
    """Aggregate each market's members into its HHI inputs and its ``leader`` in a single pass.

    The sum of squared shares equals the sum of squared revenues over the squared total, so the total need not be
    joined back to each member. Ties for leader are broken by ``member_column`` ascending, nulls last.
    """
    return member_totals.groupBy(market_keys).agg(
        expr("count(*) AS members"),
        expr("sum(net_revenue) AS net_revenue"),
        expr("sum(net_revenue * net_revenue) AS squared_revenue"),
        expr("max(net_revenue) AS top_revenue"),
        expr("min(net_revenue) AS bottom_revenue"),
        expr(
            f"min_by({member_column}, struct(-net_revenue, {member_column} IS NULL, {member_column})) AS leader"
        ),
    )


def concentration_hhi(
    ledger: DataFrame, group_column: str = "distributor_name"
) -> DataFrame:
    """Compute the HHI from percentage shares rounded to two decimal places, as a printed table would show them."""
    shares = with_total(
        aggregate_measures(ledger, group_column, only=["net_revenue"])
    ).select(percent(REVENUE_SHARE, 2).alias("share"))
    return shares.selectExpr(
        "sum(share * share) AS points", "max(share) AS largest_share_pct"
    ).select(
        expr("round(points) AS hhi_index"),
        concentration_level(as_ratio("points") / HHI_POINTS).alias(
            "concentration_level"
        ),
        "largest_share_pct",
    )


def concentration_summary(ledger: DataFrame) -> DataFrame:
    """Compute the HHI from the scorecard's unrounded shares, so even the smallest distributor contributes."""
    # When returns exceed sales, the total is negative and the lowest revenue has the largest share.
    max_share = ratio("if(net_revenue < 0, bottom_revenue, top_revenue)", "net_revenue")
    return aggregate_market_concentration(
        aggregate_measures(ledger, *BOOKED_DISTRIBUTOR_COLUMNS), [], "distributor_name"
    ).select(
        (HHI_POINTS * SQUARED_SHARES.value()).alias("hhi"),
        concentration_level(SQUARED_SHARES).alias("concentration_level"),
        (100 * max_share).value().alias("top_share_pct"),
    )


def market_concentration_trend(ledger: DataFrame) -> DataFrame:
    """Return the concentration and top distributor per quarter, region and family. Sales are deduplicated."""
    market_keys = ["year", "quarter", "region", "family"]
    indirect_sales = ledger.where("distributor_id IS NOT NULL")
    sales = deduplicate_sales(
        indirect_sales,
        YEAR,
        QUARTER,
        "region",
        "family",
        "distributor_id",
        "net_revenue",
    )
    distributor_totals = aggregate_measures(
        sales, *market_keys, "distributor_id"
    ).where("net_revenue > 0")
    return aggregate_market_concentration(
        distributor_totals, market_keys, "distributor_id"
    ).select(
        *market_keys,
        expr("members AS distributors"),
        "net_revenue",
        (HHI_POINTS * SQUARED_SHARES.value()).alias("hhi"),
        concentration_level(SQUARED_SHARES).alias("concentration_level"),
        expr("leader AS top_distributor_id"),
        (100 * TOP_SHARE).value().alias("top_share_pct"),
    )
