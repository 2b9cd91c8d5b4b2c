"""Yearly datasets for the dashboard's charts and tables. Amounts are truncated to whole dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, when

from pricefall.functions.calendar import MONTH, QUARTER, YEAR
from pricefall.functions.exact import percent, percent_change, truncate_to_dollars
from pricefall.functions.labels import (
    format_month,
    format_product_label,
    quarter_label,
    format_signed_percent,
)
from pricefall.functions.measures import (
    ASP,
    MEAN_DISCOUNT,
    MEAN_LIST_PRICE,
    MEAN_MARGIN,
    MEAN_NET_PRICE,
    NET_ROI,
    PORTFOLIO_ASP,
    REVENUE_ROI,
    REVENUE_SHARE,
)
from pricefall.functions.ratings import (
    TRAFFIC_LIGHTS,
    price_index_band,
    price_position,
    classify_roi,
)
from pricefall.operators.benchmarks import COMPETITOR_PRICE, with_benchmark
from pricefall.operators.campaigns import (
    CAMPAIGN_KEYS,
    REDEMPTION_RATE,
    aggregate_campaigns_by_year,
)
from pricefall.operators.dedupe import desc_with_tiebreakers, top_n_per_key
from pricefall.operators.tallies import (
    aggregate_measures,
    with_prior_period,
    with_total,
)
from pricefall.reports.channel import BOOKED_DISTRIBUTOR_COLUMNS, SCORECARD_MEASURES
from pricefall.reports.pricing import PRODUCT_GROUP_KEYS

MAX_DASHBOARD_PRODUCTS = 10


def trend_feed(ledger: DataFrame) -> DataFrame:
    """Return quarterly revenue, rebates and average selling price (ASP), plus monthly ASP."""
    periods = aggregate_measures(ledger, YEAR, QUARTER, MONTH).selectExpr(
        "*", "stack(2, 'quarterly', quarter, 'monthly', month) AS (section, period)"
    )
    is_quarterly = expr("section = 'quarterly'")
    return aggregate_measures(periods, "year", "section", "period").select(
        "year",
        "section",
        "period",
        when(is_quarterly, quarter_label("period"))
        .otherwise(format_month("period"))
        .alias("label"),
        when(is_quarterly, truncate_to_dollars("net_revenue")).alias("revenue"),
        when(is_quarterly, truncate_to_dollars("rebate_amount")).alias("rebate"),
        ASP.rounded(4).alias("asp"),
    )


def product_feed(
    ledger: DataFrame,
    products: DataFrame,
    competitors: DataFrame,
    limit: int = MAX_DASHBOARD_PRODUCTS,
) -> DataFrame:
    """Build the pricing matrix of each year's top product groups by revenue. ``position_code`` is ``g`` below market.

    ``family_list_price`` is averaged over all of the family's products found in ``products``, so it can be lower
    than the net price of a higher-priced group in that family.
    """
    product_sales = aggregate_measures(ledger, YEAR, "product_id", *PRODUCT_GROUP_KEYS)
    flagged_sales = product_sales.join(
        products.selectExpr("product_id", "true AS listed"), "product_id", "left"
    )
    list_price_cols = ("list_price_sum", "list_price_count")
    listed_measures = {
        name: expr(f"if(listed AND family IS NOT NULL, {name}, NULL)")
        for name in list_price_cols
    }
    family_totals = {
        name: F.sum(name).over(Window.partitionBy("year", "family"))
        for name in list_price_cols
    }
    groups = aggregate_measures(
        flagged_sales.withColumns(listed_measures), "year", *PRODUCT_GROUP_KEYS
    ).withColumns(family_totals)
    top_groups = top_n_per_key(
        groups,
        ["year"],
        desc_with_tiebreakers("net_revenue", *PRODUCT_GROUP_KEYS),
        limit,
    )
    is_below_market = price_position(MEAN_NET_PRICE, COMPETITOR_PRICE) == "Below Market"
    return with_benchmark(top_groups, competitors).select(
        "year",
        "position",
        format_product_label().alias("label"),
        "lens_type",
        "replacement",
        MEAN_LIST_PRICE.rounded(2).alias("family_list_price"),
        MEAN_NET_PRICE.rounded(2).alias("net_price"),
        percent(MEAN_DISCOUNT).alias("discount_pct"),
        percent(MEAN_MARGIN).alias("margin_pct"),
        COMPETITOR_PRICE.rounded(2).alias("competitor_price"),
        truncate_to_dollars("net_revenue").alias("revenue"),
        when(is_below_market, "g").otherwise("p").alias("position_code"),
    )


def compare_lens_prices(
    ledger: DataFrame, competitors: DataFrame, replacement: str = "Daily"
) -> DataFrame:
    """Compare net and competitor prices for each benchmarked product group on the given replacement schedule.

    ``on_dashboard`` indicates whether the group ranks high enough by revenue to appear in the pricing matrix.
    """
    revenue_window = Window.partitionBy("year").orderBy(
        desc_with_tiebreakers("net_revenue", *PRODUCT_GROUP_KEYS)
    )
    groups = aggregate_measures(ledger, YEAR, *PRODUCT_GROUP_KEYS).withColumn(
        "position", row_number().over(revenue_window)
    )
    return (
        with_benchmark(groups.where(col("replacement") == replacement), competitors)
        .select(
            "year",
            "family",
            "lens_type",
            MEAN_NET_PRICE.rounded(2).alias("net_price"),
            COMPETITOR_PRICE.rounded(2).alias("competitor_price"),
            "competitor_count",
            expr(f"position <= {MAX_DASHBOARD_PRODUCTS} AS on_dashboard"),
        )
        .where("competitor_price != 0")
    )


def promotion_feed(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return spend, revenue, redemption rate, ROI and traffic-light status per year and campaign.

    ``redemption_pct`` is the actual rate. ``recorded_pct`` is the rate implied by rebate records alone, which is
    always 100 because they contain only redeemed sales. ``rank_by`` is the sort key, based on margin ROI.
    """
    first_reward = expr(
        "min_by(reward_amount, struct(priority, promo_id)) AS reward_amount"
    )
    return (
        aggregate_campaigns_by_year(ledger, promotions)
        .join(promotions.groupBy("promo_name").agg(first_reward), "promo_name")
        .select(
            "year",
            *CAMPAIGN_KEYS,
            truncate_to_dollars("reward_amount").alias("reward"),
            "redemptions",
            truncate_to_dollars("rebate_amount").alias("spend"),
            truncate_to_dollars("net_revenue").alias("revenue"),
            lit(100.0).alias("recorded_pct"),
            percent(REDEMPTION_RATE).alias("redemption_pct"),
            REVENUE_ROI.rounded(1).alias("roi"),
            classify_roi(REVENUE_ROI, TRAFFIC_LIGHTS).alias("status"),
            NET_ROI.sort_key().alias("rank_by"),
        )
    )


def distributor_feed(ledger: DataFrame) -> DataFrame:
    """Return revenue share, price index, discount, margin and year-over-year growth per year and booked distributor.

    ``rank_by`` holds net revenue and is the table's sort key.
    """
    distributor_sales = with_total(
        aggregate_measures(
            ledger, YEAR, *BOOKED_DISTRIBUTOR_COLUMNS, only=SCORECARD_MEASURES
        ),
        per_year=True,
    )
    return (
        with_prior_period(
            distributor_sales, BOOKED_DISTRIBUTOR_COLUMNS, "year", "net_revenue"
        )
        .withColumns(
            {
                "price_index": percent(ASP / PORTFOLIO_ASP, 0).cast("long"),
                "growth": percent_change("net_revenue", "prior_net_revenue").rounded(),
            }
        )
        .select(
            "year",
            *BOOKED_DISTRIBUTOR_COLUMNS,
            percent(REVENUE_SHARE).alias("share_pct"),
            "price_index",
            price_index_band("price_index").alias("index_band"),
            percent(MEAN_DISCOUNT).alias("discount_pct"),
            percent(MEAN_MARGIN).alias("margin_pct"),
            format_signed_percent(col("growth")).alias("growth_label"),
            expr("net_revenue AS rank_by"),
        )
    )
