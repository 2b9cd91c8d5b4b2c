"""Buyer acquisition: whether rebates attract new buyers or go to existing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date, when

from pricefall.functions.exact import ratio
from pricefall.functions.measures import IS_REBATED
from pricefall.operators.benchmarks import SEGMENT_KEYS
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.periods import get_ledger_period
from pricefall.operators.tallies import aggregate_measures


def promotion_buyer_acquisition(ledger: DataFrame, window_days: int = 180) -> DataFrame:
    """Count redemptions and unrebated repurchases by promotion and buyer type. Sales are deduplicated.

    A buyer is 'existing' if it bought the family in the preceding ``window_days``, 'switched' if it bought only
    other families in that segment, 'new' otherwise, and 'unknown' if the ledger does not cover the lookback window.
    A redemption is ``followed`` if the ledger also covers the ``window_days`` after it. Purchases are pre-aggregated
    by day, so window partitions hold only a few rows per day even for the largest buyer.
    """
    group_columns = ("distributor_id", "family", *SEGMENT_KEYS, "transaction_date")
    valid_sales = ledger.where(
        "total_lenses > 0 AND distributor_id IS NOT NULL AND family IS NOT NULL"
    )
    purchases = deduplicate_sales(
        valid_sales, *group_columns, "rebate_promo_id", "rebate_amount", "net_revenue"
    )
    promo_id_sql = f"if({IS_REBATED}, rebate_promo_id, NULL) AS promo_id"
    daily_purchases = aggregate_measures(
        purchases, *group_columns, promo_id_sql, "rebate_amount = 0 AS unrebated"
    )

    day = unix_date("transaction_date")
    ledger_start, ledger_end = (
        unix_date(lit(bound).cast("date")) for bound in get_ledger_period(ledger)
    )

    def has_recent_purchase(*keys: str) -> Column:
        lookback_window = (
            Window.partitionBy("distributor_id", *keys)
            .orderBy(day)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return day - F.max(day).over(lookback_window) <= window_days

    lookahead_window = (
        Window.partitionBy("distributor_id", "family")
        .orderBy(-day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    classified_purchases = daily_purchases.withColumns(
        {
            "buyer_kind": when(day - window_days < ledger_start, "unknown")
            .when(has_recent_purchase("family"), "existing")
            .when(
                has_recent_purchase(*SEGMENT_KEYS)
                & expr("lens_type IS NOT NULL AND replacement IS NOT NULL"),
                "switched",
            )
            .otherwise("new"),
            "is_followed": day + window_days <= ledger_end,
            "came_back": F.min(when(col("unrebated"), day)).over(lookahead_window) - day
            <= window_days,
        }
    )
    return (
        classified_purchases.where("promo_id IS NOT NULL")
        .groupBy("promo_id", "buyer_kind")
        .agg(
            expr("sum(txn_count) AS redemptions"),
            expr("count(DISTINCT distributor_id) AS distributors"),
            expr("sum(rebate_amount) AS rebate_cost"),
            expr("sum(net_revenue) AS net_revenue"),
            expr("sum(if(is_followed, txn_count, 0)) AS followed"),
            expr("sum(if(is_followed AND came_back, txn_count, 0)) AS repurchased"),
        )
        .withColumn("repurchase_rate", ratio("repurchased", "followed").value())
    )
