"""The list-to-pocket price waterfall and period-over-period revenue bridges.

Sales are deduplicated in all of these reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, product

from pricefall.functions.calendar import MONTH, YEAR
from pricefall.functions.exact import ratio
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.tallies import aggregate_measures, with_prior_period

_QUANTITY_AND_VALUE = ("total_lenses", "net_revenue")


def pocket_margin_cube(
    ledger: DataFrame,
    attributes: tuple[str, ...] = ("region", "distributor_tier", "family"),
) -> DataFrame:
    """Aggregate list revenue, discounts, rebates and pocket margin for every combination of year and ``attributes``.

    ``grouped_by`` lists each row's grouping columns, which distinguishes subtotals from null values.
    Sales are pre-aggregated to the finest grain, so the cube expands those groups rather than individual sales.
    """
    keys = ("year", *attributes)
    measures = (
        "total_lenses",
        "gross_revenue",
        "net_revenue",
        "rebate_amount",
        "gross_margin",
    )
    base_aggregates = aggregate_measures(
        deduplicate_sales(ledger, YEAR, *attributes, *measures),
        *keys,
        "gross_margin IS NULL AS cost_unknown",
    )
    grouped_by_sql = ", ".join(
        f"if(grouping({key}) = 0, '{key}', NULL)" for key in keys
    )
    cube = base_aggregates.cube(*keys).agg(
        expr(f"concat_ws(',', {grouped_by_sql}) AS grouped_by"),
        expr("sum(txn_count) AS txn_count"),
        expr("sum(total_lenses) AS total_lenses"),
        expr("sum(gross_revenue) AS gross_revenue"),
        expr("sum(net_revenue) AS net_revenue"),
        expr("sum(rebate_amount) AS rebates"),
        expr("sum(gross_margin - rebate_amount) AS pocket_margin"),
    )
    return cube.select(
        expr("if(grouped_by = '', 'total', grouped_by) AS grouped_by"),
        *keys,
        "txn_count",
        "gross_revenue",
        expr("gross_revenue - net_revenue AS discounts"),
        "net_revenue",
        "rebates",
        expr("net_revenue - rebates AS pocket_revenue"),
        "pocket_margin",
        ratio("net_revenue - rebates", "total_lenses").value().alias("pocket_price"),
    )


def price_volume_mix_bridge(ledger: DataFrame) -> DataFrame:
    """Decompose each family's year-over-year revenue change into price, volume, mix and range effects.

    The first three cover products sold in both years; the range effect covers launched and discontinued products.
    """
    sales = deduplicate_sales(
        ledger.where("family IS NOT NULL"),
        "family",
        "product_id",
        YEAR,
        *_QUANTITY_AND_VALUE,
    )
    product_totals = aggregate_measures(sales, "family", "product_id", "year")
    totals_with_prior = with_prior_period(
        product_totals, ["family", "product_id"], "year", *_QUANTITY_AND_VALUE
    )
    family_totals = totals_with_prior.groupBy("family", "year").agg(
        expr("sum(net_revenue) AS net_revenue"), *_matched_basket_aggregates()
    )
    return (
        with_prior_period(family_totals, ["family"], "year", "net_revenue")
        .where("prior_net_revenue IS NOT NULL")
        .selectExpr(
            "*", "double(old_value) * new_lenses / old_lenses AS old_mix_at_new_volume"
        )
        .selectExpr(
            "family",
            "year",
            "prior_net_revenue AS prior_revenue",
            "net_revenue",
            "coalesce(new_value - new_lenses_at_old_prices, 0) AS price_effect",
            "coalesce(old_mix_at_new_volume - old_value, 0) AS volume_effect",
            "coalesce(new_lenses_at_old_prices - old_mix_at_new_volume, 0) AS mix_effect",
            "net_revenue - prior_net_revenue - coalesce(new_value - old_value, 0) AS range_effect",
        )
    )


def like_for_like_price_index(ledger: DataFrame) -> DataFrame:
    """Compute a chained monthly Fisher price index (base 100) per family, excluding product mix effects."""
    valid_sales = ledger.where(
        "family IS NOT NULL AND total_lenses > 0 AND net_revenue > 0"
    )
    sales = deduplicate_sales(
        valid_sales, "family", "product_id", YEAR, MONTH, *_QUANTITY_AND_VALUE
    )
    product_totals = aggregate_measures(sales, "family", "product_id", "year", "month")
    totals_with_prior = with_prior_period(
        product_totals,
        ["family", "product_id"],
        "year * 12 + month",
        *_QUANTITY_AND_VALUE,
    )
    laspeyres = "old_lenses_at_new_prices / old_value"
    paasche = "new_value / new_lenses_at_old_prices"
    price_links = (
        totals_with_prior.groupBy("family", "year", "month")
        .agg(*_matched_basket_aggregates())
        .selectExpr(
            "family",
            "year",
            "month",
            "matched_products",
            f"sqrt(({laspeyres}) * ({paasche})) AS price_link",
        )
    )
    cumulative_window = Window.partitionBy("family").orderBy("year", "month")
    return price_links.withColumn(
        "price_index",
        100 * product(expr("coalesce(price_link, 1)")).over(cumulative_window),
    )


def _matched_basket_aggregates() -> list[Column]:
    """Return aggregate expressions over products with positive volume in both the current and prior period."""
    aggregates = {
        "matched_products": "count(*)",
        "old_lenses": "sum(prior_total_lenses)",
        "new_lenses": "sum(total_lenses)",
        "old_value": "sum(prior_net_revenue)",
        "new_value": "sum(net_revenue)",
        "old_lenses_at_new_prices": "sum(try_divide(double(net_revenue) * prior_total_lenses, total_lenses))",
        "new_lenses_at_old_prices": "sum(try_divide(double(prior_net_revenue) * total_lenses, prior_total_lenses))",
    }
    is_matched = "total_lenses > 0 AND prior_total_lenses > 0"
    return [
        expr(f"{aggregate_sql} FILTER (WHERE {is_matched}) AS {name}")
        for name, aggregate_sql in aggregates.items()
    ]
