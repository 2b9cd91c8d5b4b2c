"""Volume, revenue and price trend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from pricefall import policy
from pricefall.functions.calendar import MONTH, QUARTER, YEAR
from pricefall.functions.exact import percent, percent_change, ratio
from pricefall.functions.labels import format_month
from pricefall.functions.measures import (
    ASP,
    MEAN_DISCOUNT,
    MEAN_MARGIN,
    MEAN_NET_PRICE,
    REALIZATION,
    REBATED_SHARE,
    WEIGHTED_LIST_PRICE,
)
from pricefall.operators.dedupe import asc_by_keys, deduplicate_sales
from pricefall.operators.tallies import aggregate_measures, with_prior_period

# Average selling price (ASP) expressions over the output of :func:`aggregate_before_and_after`.
ASP_BEFORE = ratio("revenue_before", "volume_before")
ASP_AFTER = ratio("revenue_after", "volume_after")
ASP_CHANGE = percent_change(ASP_AFTER, ASP_BEFORE)


def quarterly_kpis(ledger: DataFrame) -> DataFrame:
    """Return the core pricing KPIs per quarter, rounded for display.

    Only ``total_transactions`` is deduplicated. It is aggregated separately so that the deduplication
    shuffle carries only the keys rather than every partial sum.
    """
    quarter_keys = ["year", "quarter"]
    txn_counts = (
        deduplicate_sales(ledger, YEAR, QUARTER)
        .groupBy(quarter_keys)
        .agg(expr("count(*) AS total_transactions"))
    )
    return (
        aggregate_measures(ledger, YEAR, QUARTER)
        .join(txn_counts, quarter_keys)
        .select(
            *quarter_keys,
            "total_transactions",
            expr("total_lenses AS total_lenses_sold"),
            expr("round(net_revenue) AS total_net_revenue"),
            expr("round(gross_revenue) AS total_gross_revenue"),
            ASP.rounded(4).alias("avg_net_price_per_lens"),
            percent(MEAN_DISCOUNT).alias("avg_discount_pct"),
            expr("round(gross_margin) AS total_gross_margin"),
            percent(MEAN_MARGIN).alias("avg_margin_pct"),
            expr("round(rebate_amount) AS total_rebate_payout"),
            percent(REBATED_SHARE).alias("rebate_redemption_pct"),
        )
        .orderBy(quarter_keys)
    )


def quarterly_summary(ledger: DataFrame) -> DataFrame:
    """Return unrounded volume, revenue, margin and rebate spend per quarter."""
    return (
        aggregate_measures(ledger, YEAR, QUARTER)
        .select(
            "year",
            "quarter",
            expr("txn_count AS transactions"),
            "total_lenses",
            "net_revenue",
            "gross_margin",
            MEAN_DISCOUNT.value().alias("avg_discount"),
            MEAN_MARGIN.value().alias("avg_margin"),
            expr("rebate_amount AS rebate_spend"),
            ASP.value().alias("asp"),
            (100 * ratio("rebate_amount", "net_revenue"))
            .value()
            .alias("rebate_pct_rev"),
        )
        .orderBy("year", "quarter")
    )


def monthly_trend(ledger: DataFrame) -> DataFrame:
    """Return unrounded revenue, volume, discount, margin, rebates and ASP per month."""
    return (
        aggregate_measures(ledger, YEAR, MONTH)
        .select(
            "year",
            "month",
            "net_revenue",
            expr("total_lenses AS volume"),
            MEAN_DISCOUNT.value().alias("avg_discount"),
            MEAN_MARGIN.value().alias("avg_margin"),
            expr("rebate_amount AS rebate_spend"),
            ASP.value().alias("asp"),
        )
        .orderBy("year", "month")
    )


def monthly_price_realization(ledger: DataFrame) -> DataFrame:
    """Return monthly volume-weighted list and net prices to show whether list price increases are realized."""
    return (
        aggregate_measures(ledger, YEAR, MONTH)
        .select(
            "year",
            "month",
            format_month("month").alias("month_name"),
            ASP.rounded(4).alias("avg_net_price"),
            WEIGHTED_LIST_PRICE.rounded(4).alias("avg_list_price"),
            percent(1 - REALIZATION).alias("realized_discount_pct"),
            expr("total_lenses AS volume"),
            expr("round(net_revenue) AS net_revenue"),
        )
        .orderBy("year", "month")
    )


def family_deep_dive(ledger: DataFrame, family: str) -> DataFrame:
    """Return monthly price, discount, margin and rebate metrics for one product family."""
    return (
        aggregate_measures(ledger.where(col("family") == family), YEAR, MONTH)
        .select(
            "year",
            format_month("month").alias("month_name"),
            "month",
            "txn_count",
            expr("total_lenses AS lenses_sold"),
            MEAN_NET_PRICE.rounded(4).alias("avg_net_price"),
            percent(MEAN_DISCOUNT).alias("avg_discount_pct"),
            percent(MEAN_MARGIN).alias("avg_margin_pct"),
            expr("rebated_count AS rebate_redemptions"),
            expr("round(rebate_amount) AS total_rebate_cost"),
            expr("round(net_revenue) AS net_revenue"),
        )
        .orderBy("year", "month")
    )


def family_qoq_growth(ledger: DataFrame) -> DataFrame:
    """Return quarter-over-quarter growth per family for Q2 through Q4.

    Growth is calculated from the rounded values in the report so that readers can reproduce it. Sales
    with a null family are not comparable across quarters, so their growth is null.
    """
    quarterly_totals = aggregate_measures(ledger, "family", YEAR, QUARTER).withColumns(
        {"revenue": F.round("net_revenue"), "asp": ASP.rounded(4)}
    )
    quarterly_metrics = quarterly_totals.selectExpr(
        "*", "if(family IS NULL, NULL, struct(revenue, asp, total_lenses)) AS figures"
    )
    return (
        with_prior_period(quarterly_metrics, ["family", "year"], "quarter", "figures")
        .where("quarter > 1")
        .select(
            "family",
            "year",
            expr("quarter AS current_quarter"),
            expr("revenue AS curr_revenue"),
            expr("prior_figures.revenue AS prev_revenue"),
            percent_change("revenue", "prior_figures.revenue")
            .rounded(1)
            .alias("revenue_growth_pct"),
            expr("asp AS curr_asp"),
            expr("prior_figures.asp AS prev_asp"),
            percent_change("asp", "prior_figures.asp")
            .rounded(1)
            .alias("asp_change_pct"),
            expr("total_lenses AS curr_volume"),
            percent_change("total_lenses", "prior_figures.total_lenses")
            .rounded(1)
            .alias("volume_growth_pct"),
        )
        .orderBy(asc_by_keys("family", "year", "current_quarter"))
    )


def aggregate_before_and_after(
    ledger: DataFrame,
    split_month: int = policy.UPLIFT_MONTH,
    keys: tuple[str, ...] = ("family",),
) -> DataFrame:
    """Pivot revenue and volume per year and ``keys`` into columns for before ``split_month`` and from it onward."""
    period_totals = aggregate_measures(
        ledger, YEAR, *keys, f"month(transaction_date) < {split_month} AS is_before"
    )
    return period_totals.groupBy("year", *keys).agg(
        expr("sum(if(is_before, net_revenue, 0)) AS revenue_before"),
        expr("sum(if(is_before, 0, net_revenue)) AS revenue_after"),
        expr("sum(if(is_before, total_lenses, 0)) AS volume_before"),
        expr("sum(if(is_before, 0, total_lenses)) AS volume_after"),
    )


def price_change_impact(
    ledger: DataFrame,
    split_month: int = policy.UPLIFT_MONTH,
    keys: tuple[str, ...] = ("family",),
) -> DataFrame:
    """Compare each year's ASP and volume before and after a price increase effective from ``split_month``."""
    return aggregate_before_and_after(ledger, split_month, keys).select(
        "year",
        *keys,
        ASP_BEFORE.value().alias("asp_before"),
        ASP_AFTER.value().alias("asp_after"),
        ASP_CHANGE.value().alias("asp_change_pct"),
        "volume_before",
        "volume_after",
        percent_change("volume_after", "volume_before")
        .value()
        .alias("volume_change_pct"),
    )


def rolling_product_price(ledger: DataFrame, days: int = 28) -> DataFrame:
    """Compare each product's ASP over a rolling window of ``days`` with the prior window to detect price erosion early.

    Sales are deduplicated first. Windows run over daily totals, so they hold one row per day regardless of sales volume.
    """
    sales = deduplicate_sales(
        ledger, "product_id", "transaction_date", "total_lenses", "net_revenue"
    )
    product_window = Window.partitionBy("product_id").orderBy(
        unix_date("transaction_date")
    )
    current_window = product_window.rangeBetween(1 - days, 0)
    prior_window = product_window.rangeBetween(1 - 2 * days, -days)
    daily_totals = aggregate_measures(
        sales, "product_id", "transaction_date"
    ).selectExpr("*", "bigint(net_revenue * 100) AS cents")
    rolling_totals = daily_totals.withColumns(
        {
            "recent_lenses": F.sum("total_lenses").over(current_window),
            "recent_cents": F.sum("cents").over(current_window),
            "earlier_lenses": F.sum("total_lenses").over(prior_window),
            "earlier_cents": F.sum("cents").over(prior_window),
        }
    )
    price = ratio("recent_cents", "recent_lenses") / 100
    prior_price = ratio("earlier_cents", "earlier_lenses") / 100
    return rolling_totals.select(
        "product_id",
        "transaction_date",
        expr(f"recent_lenses AS lenses_{days}d"),
        price.value().alias(f"asp_{days}d"),
        prior_price.value().alias(f"prior_asp_{days}d"),
        percent_change(price, prior_price).value().alias("change_pct"),
    )
