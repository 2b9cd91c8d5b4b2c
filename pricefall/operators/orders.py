"""Transform raw order lines into priced sales: validation, the list-to-net price waterfall and rebates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from pricefall import policy
from pricefall.functions.calendar import MONTH, MONTH_NAME, QUARTER, YEAR
from pricefall.functions.exact import ratio
from pricefall.functions.ratings import lookup_rule
from pricefall.operators.attribution import with_winning_promotion
from pricefall.operators.dedupe import latest_per_key
from pricefall.sources.schemas import BUILT_LEDGER

IS_VALID = "status = 'valid'"

_STATUS_SQL = """
    CASE
        WHEN quantity_boxes = 0 THEN 'cancelled'
        WHEN product_listed IS NULL THEN 'unknown_product'
        WHEN distributor_listed IS NULL THEN 'unknown_distributor'
        WHEN quantity_boxes IS NULL OR quantity_boxes < 0 THEN 'bad_quantity'
        WHEN discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 1 THEN 'bad_discount'
        ELSE 'valid'
    END
"""


def get_latest_orders(order_lines: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the highest revision of each order."""
    return latest_per_key(order_lines, ["transaction_id"], "revision")


def validate_orders(
    orders: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Enrich orders with product and distributor attributes, and add a validation ``status``.

    Ids must match exactly; no cleansing is applied. Spark broadcasts each dimension if it is small enough.
    Otherwise it shuffles both sides, and adaptive query execution splits partitions skewed by a large distributor.
    """
    product_dim = products.withColumnRenamed("list_price_per_lens", "catalogue_price")
    distributor_dim = distributors.selectExpr(
        "distributor_id",
        "distributor_name",
        "tier AS distributor_tier",
        "region",
        "true AS distributor_listed",
    )
    return (
        orders.join(
            product_dim.selectExpr("*", "true AS product_listed"), "product_id", "left"
        )
        .join(distributor_dim, "distributor_id", "left")
        .withColumn("status", expr(_STATUS_SQL))
        .drop("product_listed", "distributor_listed")
    )


def price_orders(
    validated_orders: DataFrame, promotions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Price the valid orders and return them in the ledger schema, followed by any ``extra_cols``."""
    sales = apply_rebates(
        apply_price_waterfall(
            convert_boxes_to_lenses(validated_orders.where(IS_VALID))
        ),
        promotions,
    )
    dated_sales = sales.selectExpr(
        "*", YEAR, QUARTER, MONTH, MONTH_NAME, "entered_at AS posted_at"
    )
    # Casting to the schema types rounds prices to four decimal places and amounts to cents, half away from zero.
    casts = (
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in BUILT_LEDGER.schema
    )
    return dated_sales.selectExpr(*casts, *extra_cols)


def convert_boxes_to_lenses(
    orders: DataFrame,
    pack_sizes: Mapping[str, int] = policy.PACK_SIZES,
    default: int = policy.DEFAULT_PACK_SIZE,
) -> DataFrame:
    """Look up ``lenses_per_box`` by replacement schedule and compute ``total_lenses``."""
    with_pack_size = orders.withColumn(
        "lenses_per_box", lookup_rule(pack_sizes, "replacement", default)
    )
    return with_pack_size.selectExpr(
        "*", "bigint(quantity_boxes) * lenses_per_box AS total_lenses"
    )


def apply_price_waterfall(
    orders: DataFrame, uplift_month: int = policy.UPLIFT_MONTH
) -> DataFrame:
    """Derive list and net prices from the catalogue price, then compute revenue, cost and margin.

    Prices and amounts stay unrounded so that each can be rounded once, from exact inputs. The casts only
    narrow operand precision; without them Spark would reduce the scale to fit the results into 38 digits.
    """
    uplift_sql = f"if(month(transaction_date) >= {uplift_month}, coalesce(price_uplift, 0.0), 0.0)"
    lenses_sql = "CAST(total_lenses AS decimal(13, 0))"
    priced = orders.selectExpr(
        "*",
        f"CAST(catalogue_price * (1 + {uplift_sql}) AS decimal(16, 8)) AS list_price_per_lens",
        "CAST(list_price_per_lens * (1 - discount_pct) AS decimal(20, 12)) AS net_price_per_lens",
        f"list_price_per_lens * {lenses_sql} AS gross_revenue",
        f"net_price_per_lens * {lenses_sql} AS net_revenue",
        f"cogs_per_lens * {lenses_sql} AS total_cogs",
        "net_revenue - total_cogs AS gross_margin",
    )
    margin = ratio("net_price_per_lens - cogs_per_lens", "net_price_per_lens")
    return priced.withColumn(
        "margin_pct", when(expr("net_revenue > 0"), margin.rounded(4)).otherwise(0)
    )


def apply_rebates(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Attribute each order to its winning promotion and apply the flat rebate if it was redeemed."""
    return with_winning_promotion(orders, promotions).selectExpr(
        *orders.columns,
        "promo_id AS eligible_promo_id",
        "if(redeemed, promo_id, NULL) AS rebate_promo_id",
        "coalesce(if(redeemed, reward_amount, NULL), 0) AS rebate_amount",
    )
