"""Pricing reports: competitor benchmarks and price change recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricefall import policy
from pricefall.functions.calendar import YEAR
from pricefall.functions.exact import as_ratio, percent, ratio
from pricefall.functions.labels import format_signed_percent
from pricefall.functions.measures import (
    MEAN_DISCOUNT,
    MEAN_LIST_PRICE,
    MEAN_MARGIN,
    MEAN_NET_PRICE,
    REVENUE_SHARE,
)
from pricefall.functions.ratings import recommend_price_action, price_position
from pricefall.operators.benchmarks import (
    COMPETITOR_PRICE,
    SEGMENT_KEYS,
    competitor_gap,
    with_benchmark,
)
from pricefall.operators.dedupe import (
    asc_by_keys,
    desc_with_tiebreakers,
    top,
    deduplicate_sales,
)
from pricefall.operators.histograms import (
    build_cumulative_histogram,
    percentile,
    percentile_reached_sql,
)
from pricefall.operators.tallies import aggregate_measures, with_total

PRODUCT_GROUP_KEYS = ("family", *SEGMENT_KEYS)
BOOKED_PRODUCT_COLUMNS = ("product_name", *PRODUCT_GROUP_KEYS)

# The catalogue reports compare against the benchmark as displayed, rounded to four decimal places.
_ROUNDED_BENCHMARK = as_ratio("avg_competitor_price")


def family_pricing_matrix(
    ledger: DataFrame, products: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Return list price, net price, margin and market position per family and segment in the current catalogue."""
    return (
        aggregate_measures(
            _aggregate_catalogue_sales(ledger, products, competitors),
            *PRODUCT_GROUP_KEYS,
            "avg_competitor_price",
        )
        .select(
            *PRODUCT_GROUP_KEYS,
            "txn_count",
            "total_lenses",
            expr("round(net_revenue) AS net_revenue"),
            MEAN_LIST_PRICE.rounded(4).alias("avg_list_price"),
            MEAN_NET_PRICE.rounded(4).alias("avg_net_price"),
            percent(MEAN_DISCOUNT).alias("avg_discount_pct"),
            percent(MEAN_MARGIN).alias("avg_margin_pct"),
            "avg_competitor_price",
            price_position(MEAN_NET_PRICE, _ROUNDED_BENCHMARK).alias("price_position"),
        )
        .orderBy(desc_with_tiebreakers("net_revenue", *PRODUCT_GROUP_KEYS))
    )


def pricing_recommendations(
    ledger: DataFrame,
    products: DataFrame,
    competitors: DataFrame,
    increase: Decimal = policy.STANDARD_INCREASE,
) -> DataFrame:
    """Recommend a price action per catalogue product, sorted by descending revenue gain from ``increase``."""
    keys = ("product_name", "family", "avg_competitor_price")
    gain_column = f"est_revenue_from_{_format_pct_label(increase)}_increase"
    return (
        aggregate_measures(
            _aggregate_catalogue_sales(ledger, products, competitors), *keys
        )
        .select(
            "product_name",
            "family",
            MEAN_NET_PRICE.rounded(4).alias("current_avg_net"),
            "avg_competitor_price",
            competitor_gap(MEAN_NET_PRICE, _ROUNDED_BENCHMARK)
            .rounded(1)
            .alias("gap_to_competitor_pct"),
            percent(MEAN_MARGIN).alias("current_margin_pct"),
            expr("total_lenses AS annual_volume"),
            (as_ratio("net_revenue") * increase).rounded().alias(gain_column),
            recommend_price_action(
                MEAN_NET_PRICE, _ROUNDED_BENCHMARK, MEAN_MARGIN
            ).alias("recommendation"),
        )
        .orderBy(desc_with_tiebreakers(gain_column, *keys))
    )


def family_summary(ledger: DataFrame, competitors: DataFrame) -> DataFrame:
    """Return unrounded prices and market position per family and segment as booked, including retired products."""
    return (
        with_benchmark(aggregate_measures(ledger, *PRODUCT_GROUP_KEYS), competitors)
        .select(
            *PRODUCT_GROUP_KEYS,
            "net_revenue",
            expr("total_lenses AS volume"),
            MEAN_LIST_PRICE.value().alias("avg_list"),
            MEAN_NET_PRICE.value().alias("avg_net"),
            MEAN_DISCOUNT.value().alias("avg_discount"),
            MEAN_MARGIN.value().alias("avg_margin"),
            COMPETITOR_PRICE.value().alias("competitor_avg"),
            price_position(
                MEAN_NET_PRICE, COMPETITOR_PRICE, "At Market / No Comp"
            ).alias("price_position"),
        )
        .orderBy(desc_with_tiebreakers("net_revenue", *PRODUCT_GROUP_KEYS))
    )


def competitor_benchmark(ledger: DataFrame, competitors: DataFrame) -> DataFrame:
    """Return each segment's benchmark with the revenue it covers and the number of competitor prices it uses.

    Other reports label a price with no benchmark "at market"; this one shows where that is due to missing data.
    """
    segments = with_total(
        aggregate_measures(
            ledger,
            *SEGMENT_KEYS,
            only=["net_revenue", "net_price_sum", "net_price_count"],
        )
    )
    return with_benchmark(segments, competitors).select(
        *SEGMENT_KEYS,
        "net_revenue",
        (100 * REVENUE_SHARE).value().alias("revenue_share_pct"),
        MEAN_NET_PRICE.value().alias("avg_net"),
        expr("coalesce(competitor_count, 0) AS competitor_count"),
        COMPETITOR_PRICE.value().alias("competitor_avg"),
        competitor_gap(MEAN_NET_PRICE).rounded(1).alias("gap_pct"),
    )


def compute_product_positions(
    ledger: DataFrame, products: DataFrame, competitors: DataFrame, *extra_measures: str
) -> DataFrame:
    """Compute price, margin, competitor gap, price action and any ``extra_measures`` per catalogue product.

    Products are grouped by the name and attributes recorded at the time of sale.
    """
    product_sales = aggregate_measures(
        ledger, "product_id", *BOOKED_PRODUCT_COLUMNS
    ).join(products, "product_id", "left_semi")
    return with_benchmark(
        aggregate_measures(product_sales, *BOOKED_PRODUCT_COLUMNS), competitors
    ).select(
        *BOOKED_PRODUCT_COLUMNS,
        MEAN_NET_PRICE.value().alias("avg_net"),
        MEAN_MARGIN.value().alias("avg_margin"),
        expr("total_lenses AS volume"),
        "net_revenue",
        COMPETITOR_PRICE.value().alias("competitor_avg"),
        competitor_gap(MEAN_NET_PRICE).rounded(1).alias("gap_pct"),
        (as_ratio("net_revenue") * policy.STANDARD_INCREASE)
        .rounded()
        .alias("est_2pct_increase"),
        recommend_price_action(MEAN_NET_PRICE, COMPETITOR_PRICE, MEAN_MARGIN).alias(
            "action"
        ),
        *extra_measures,
    )


def price_opportunities(
    ledger: DataFrame, products: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Return each catalogue product's competitor gap and revenue gain from a 2% increase, sorted by name."""
    return (
        compute_product_positions(ledger, products, competitors)
        .drop("action")
        .orderBy(asc_by_keys(*BOOKED_PRODUCT_COLUMNS))
    )


def top_price_actions(
    ledger: DataFrame, products: DataFrame, competitors: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue gain from a 2% increase, each with its recommended price action."""
    sort_order = desc_with_tiebreakers("est_2pct_increase", *BOOKED_PRODUCT_COLUMNS)
    return top(
        compute_product_positions(ledger, products, competitors), sort_order, limit
    ).select(
        "position",
        *BOOKED_PRODUCT_COLUMNS,
        "avg_net",
        "avg_margin",
        "competitor_avg",
        "est_2pct_increase",
        format_signed_percent(col("gap_pct")).alias("gap_label"),
        "action",
    )


def price_increase_scenarios(
    ledger: DataFrame,
    increases_pct: Sequence[int] = (2, 3, 5),
    keys: tuple[str, ...] = ("product_id",),
) -> DataFrame:
    """Estimate the extra yearly revenue from each price increase, assuming volume and rebates stay constant."""
    increases_sql = ", ".join(map(str, increases_pct))
    scenarios = (
        aggregate_measures(ledger, YEAR, *keys)
        .selectExpr(
            "year",
            *keys,
            f"explode(array({increases_sql})) AS increase_pct",
            "net_revenue",
            "total_lenses",
        )
        .withColumnRenamed("total_lenses", "volume")
        .selectExpr("*", "net_revenue * increase_pct * 0.01 AS extra_revenue")
    )
    return scenarios.withColumn(
        "new_asp", ratio("net_revenue + extra_revenue", "volume").value()
    )


def product_price_bands(ledger: DataFrame) -> DataFrame:
    """Compute each product's yearly net price spread and the gain from raising lower prices to the median.

    Sales are deduplicated; returns and free goods are excluded.
    """
    paid_sales = ledger.where("total_lenses > 0 AND net_price_per_lens > 0")
    sales = deduplicate_sales(
        paid_sales, YEAR, "product_id", "net_price_per_lens AS price", "total_lenses"
    )
    bands = (
        build_cumulative_histogram(sales, ["year", "product_id"], "price")
        .groupBy("year", "product_id")
        .agg(
            expr("sum(txn_count) AS txn_count"),
            percentile("price", 10).alias("p10_price"),
            percentile("price", 50).alias("median_price"),
            percentile("price", 90).alias("p90_price"),
            expr(
                f"sum(total_lenses) FILTER (WHERE NOT {percentile_reached_sql(50)}) AS cheaper_lenses"
            ),
            expr(
                f"sum(price * total_lenses) FILTER (WHERE NOT {percentile_reached_sql(50)}) AS cheaper_value"
            ),
        )
    )
    return bands.withColumns(
        {
            "band_width_pct": (
                100 * ratio("p90_price - p10_price", "median_price")
            ).value(),
            "gain_at_median": expr(
                "coalesce(median_price * cheaper_lenses - cheaper_value, 0)"
            ),
        }
    ).drop("cheaper_lenses", "cheaper_value")


def _aggregate_catalogue_sales(
    ledger: DataFrame, products: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Aggregate sales per catalogue product and add its current attributes and benchmark.

    Aggregating first avoids joining the full ledger.
    """
    catalogue = with_benchmark(products, competitors).withColumn(
        "avg_competitor_price", COMPETITOR_PRICE.rounded(4)
    )
    return aggregate_measures(ledger, "product_id").join(catalogue, "product_id")


def _format_pct_label(fraction: Decimal) -> str:
    """Format a fraction for use in a column name: ``2pct`` for 0.02, ``2_5pct`` for 0.025."""
    return f"{float(fraction * 100):g}pct".replace(".", "_")
