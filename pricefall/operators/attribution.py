"""Promotion eligibility and attribution for sales.

A sale is eligible if the promotion lists its family and the sale date is in the promotion's inclusive date range.
The eligible promotion with the lowest priority value wins the attribution, whether or not the buyer redeems it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_PROMOTION_COLUMNS = (
    "priority",
    "promo_id",
    "promo_name",
    "promo_type",
    "reward_amount",
)


def explode_promotion_offers(promotions: DataFrame) -> DataFrame:
    """Return one row per promotion and eligible family, valid from ``offer_from`` to ``offer_until`` (exclusive)."""
    offers = promotions.where("start_date <= end_date").selectExpr(
        "explode(array_distinct(eligible_families)) AS offer_family",
        "start_date AS offer_from",
        "date_add(end_date, 1) AS offer_until",
        *_PROMOTION_COLUMNS,
    )
    return offers.where("offer_family IS NOT NULL")


def rank_offers_by_interval(promotions: DataFrame) -> DataFrame:
    """Split each family's offers into intervals with a constant set of active offers, ranked by ``precedence``.

    Ranking promotions per interval rather than per sale avoids shuffling the sales.
    A family has fewer than two intervals per offer, regardless of campaign duration.
    """
    by_family = explode_promotion_offers(promotions).groupBy("offer_family")
    family_offers = by_family.agg(
        expr(
            f"array_sort(collect_list(struct({', '.join(_PROMOTION_COLUMNS)}, offer_from, offer_until))) AS offers"
        )
    )
    bounds = family_offers.withColumn(
        "cuts", expr("array_sort(array_union(offers.offer_from, offers.offer_until))")
    )
    intervals = bounds.selectExpr("*", "posexplode(cuts) AS (cut_number, cut)")
    active_offers_sql = (
        "filter(offers, offer -> offer.offer_from <= cut AND cut < offer.offer_until)"
    )
    return intervals.selectExpr(
        "*", f"posexplode({active_offers_sql}) AS (place, offer)"
    ).selectExpr(
        "offer_family",
        "cut AS offer_from",
        "get(cuts, cut_number + 1) AS offer_until",
        "place + 1 AS precedence",
        *(f"offer.{column}" for column in _PROMOTION_COLUMNS),
    )


def with_eligible_promotions(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return one row per sale and eligible promotion, with the promotion's columns and ``precedence``."""
    return _join_offers(sales, rank_offers_by_interval(promotions), "inner")


def with_winning_promotion(
    sales: DataFrame, promotions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each sale to its top-ranked promotion. ``how="inner"`` drops sales with no eligible promotion."""
    return _join_offers(
        sales,
        rank_offers_by_interval(promotions).where("precedence = 1").drop("precedence"),
        how,
    )


def _join_offers(sales: DataFrame, offers: DataFrame, how: str) -> DataFrame:
    condition = expr(
        "family = offer_family AND transaction_date >= offer_from AND transaction_date < offer_until"
    )
    return sales.join(offers, condition, how).drop(
        "offer_family", "offer_from", "offer_until"
    )
