"""Elasticity of order size with respect to net price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricefall import policy
from pricefall.operators.dedupe import deduplicate_sales


def estimate_price_elasticity(ledger: DataFrame) -> DataFrame:
    """Estimate each family's price elasticity and the implied revenue change from a 2% price increase.

    Regresses log lens volume on log net price with product-distributor fixed effects, so neither a
    distributor's typical order size nor a product's price level confounds the estimate.
    """
    valid_sales = ledger.where(
        "family IS NOT NULL AND distributor_id IS NOT NULL AND total_lenses > 0 AND net_price_per_lens > 0"
    )
    group_keys = ("family", "product_id", "distributor_id")
    group_stats = (
        deduplicate_sales(
            valid_sales, *group_keys, "net_price_per_lens AS price", "total_lenses"
        )
        .selectExpr(*group_keys, "price", "ln(price) AS x", "ln(total_lenses) AS y")
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS sales"),
            expr("min(price) < max(price) AS price_varies"),
            expr("regr_sxy(y, x) AS xy"),
            expr("regr_sxx(y, x) AS xx"),
        )
        .where("price_varies")
    )
    elasticities = group_stats.groupBy("family").agg(
        expr("count(*) AS cells"),
        expr("sum(sales) AS observations"),
        expr("sum(xy) / sum(xx) AS elasticity"),
    )
    price_factor = 1 + policy.STANDARD_INCREASE
    return elasticities.selectExpr(
        "*", f"100 * (power({price_factor}, 1 + elasticity) - 1) AS revenue_change_pct"
    )
