"""Yearly promotion and campaign metrics, computed from rebated sales and attributed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricefall.functions.calendar import YEAR
from pricefall.functions.exact import ratio
from pricefall.functions.measures import IS_REBATED
from pricefall.operators.attribution import with_winning_promotion
from pricefall.operators.tallies import aggregate_measures

# Promotions with the same name and type belong to the same campaign.
CAMPAIGN_KEYS = ("promo_name", "promo_type")

REDEMPTION_RATE = ratio("won_and_rebated", "won")

_METRIC_COLUMNS = (
    "redemptions",
    "net_revenue",
    "gross_margin",
    "rebate_amount",
    "won",
    "won_and_rebated",
)


def aggregate_promotions_by_year(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate metrics by ``year`` and ``promo_id``, including ids that are missing from ``promotions``.

    ``redemptions``, ``net_revenue``, ``gross_margin`` and ``rebate_amount`` cover the rebated sales that
    reference the promotion. ``won`` counts the sales attributed to it by priority, and ``won_and_rebated``
    counts the subset that received a rebate. Each set of metrics is null if it has no matching sales.
    """
    return _sum_metrics(_compute_daily_metrics(ledger, promotions), "year", "promo_id")


def aggregate_campaigns_by_year(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return the :func:`aggregate_promotions_by_year` metrics per known campaign, for years with redemptions."""
    matched_metrics = _compute_daily_metrics(ledger, promotions).join(
        promotions, "promo_id"
    )
    return _sum_metrics(matched_metrics, "year", *CAMPAIGN_KEYS).where(
        "redemptions > 0"
    )


def _compute_daily_metrics(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    # Unpivot each daily aggregate into rows for the paying and the attributed promotion, so one scan covers both.
    daily = aggregate_measures(
        ledger,
        "transaction_date",
        "family",
        f"if({IS_REBATED}, rebate_promo_id, NULL) AS paid_by",
    )
    unpivot_sql = f"""
        stack(
            2,
            paid_by, txn_count, net_revenue, gross_margin, rebate_amount, NULL, NULL,
            promo_id, NULL, NULL, NULL, NULL, txn_count, rebated_count
        ) AS (promo_id, {", ".join(_METRIC_COLUMNS)})
    """
    return (
        with_winning_promotion(daily, promotions)
        .selectExpr(YEAR, unpivot_sql)
        .where("promo_id IS NOT NULL")
    )


def _sum_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    return metrics.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in _METRIC_COLUMNS)
    )
