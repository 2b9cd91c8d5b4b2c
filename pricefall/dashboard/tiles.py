"""Dashboard KPI tiles, one row per year.

KPIs are computed from the same rounded values as the detail feeds, so the displayed totals reconcile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from pricefall import policy
from pricefall.functions.calendar import QUARTER, YEAR
from pricefall.functions.exact import (
    percent,
    percent_change,
    ratio,
    truncate_to_dollars,
)
from pricefall.functions.labels import format_millions
from pricefall.functions.measures import ASP
from pricefall.functions.ratings import HHI_POINTS, concentration_level, contract_state
from pricefall.operators.campaigns import REDEMPTION_RATE, aggregate_campaigns_by_year
from pricefall.operators.tallies import aggregate_measures
from pricefall.reports.channel import BOOKED_DISTRIBUTOR_COLUMNS
from pricefall.reports.concentration import (
    SQUARED_SHARES,
    TOP_SHARE,
    aggregate_market_concentration,
)


def overview_kpis(ledger: DataFrame) -> DataFrame:
    """Compute Q4 revenue and rebates versus Q3, Q4 average selling price versus Q1, and annual totals."""
    quarterly_df = aggregate_measures(ledger, YEAR, QUARTER).withColumns(
        {
            "revenue": truncate_to_dollars("net_revenue"),
            "rebate": truncate_to_dollars("rebate_amount"),
            "asp": ASP.rounded(4),
        }
    )
    quarter_metrics = [
        (4, "revenue"),
        (3, "revenue"),
        (4, "asp"),
        (1, "asp"),
        (4, "rebate"),
        (3, "rebate"),
    ]
    yearly_df = quarterly_df.groupBy("year").agg(
        *(
            expr(f"max({metric}) FILTER (WHERE quarter = {q}) AS q{q}_{metric}")
            for q, metric in quarter_metrics
        ),
        expr("sum(revenue) AS year_revenue"),
        expr("sum(txn_count) AS transactions"),
        expr("sum(total_lenses) AS lenses"),
    )
    return yearly_df.select(
        "year",
        "q4_revenue",
        percent_change("q4_revenue", "q3_revenue")
        .rounded(1)
        .alias("revenue_change_pct"),
        "q4_asp",
        percent_change("q4_asp", "q1_asp").rounded(1).alias("asp_change_pct"),
        "q4_rebate",
        percent_change("q4_rebate", "q3_rebate").rounded().alias("rebate_change_pct"),
        percent(ratio("q4_rebate", "q4_revenue"), 0).alias("rebate_share_pct"),
        "year_revenue",
        format_millions("year_revenue").alias("revenue_label"),
        "transactions",
        "lenses",
    )


def promotion_kpis(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute total spend, promoted revenue, blended ROI and the mean campaign redemption rate."""
    yearly_df = (
        aggregate_campaigns_by_year(ledger, promotions)
        .groupBy("year")
        .agg(
            expr("count(*) AS campaigns"),
            F.sum(truncate_to_dollars("rebate_amount")).alias("total_spend"),
            F.sum(truncate_to_dollars("net_revenue")).alias("promo_revenue"),
            avg((100 * REDEMPTION_RATE).value()).alias("mean_rate"),
        )
    )
    return yearly_df.select(
        "year",
        "campaigns",
        "total_spend",
        "promo_revenue",
        ratio("promo_revenue", "total_spend").rounded(1).alias("blended_roi"),
        # The rates have no common denominator, so they are averaged as doubles. Casting to ten decimal
        # places removes the floating-point error at rounding ties.
        expr("round(CAST(mean_rate AS decimal(13, 10)), 1) AS avg_redemption_pct"),
        lit(100.0).alias("avg_recorded_pct"),
    )


def channel_kpis(
    ledger: DataFrame,
    contracts: DataFrame,
    horizon_days: int = policy.RENEWAL_HORIZON_DAYS,
) -> DataFrame:
    """Compute market concentration, the top distributor and the number of contracts pending renewal at year end."""
    candidate_years_expr = f"explode(sequence(year(date_sub(end_date, {horizon_days})), year(end_date))) AS year"
    state_at_year_end = contract_state(
        expr("datediff(end_date, make_date(year, 12, 31))"), horizon_days
    )
    pending_df = contracts.selectExpr("end_date", candidate_years_expr).where(
        state_at_year_end == "Pending"
    )
    return (
        aggregate_market_concentration(
            aggregate_measures(ledger, YEAR, *BOOKED_DISTRIBUTOR_COLUMNS),
            ["year"],
            "distributor_name",
        )
        .join(pending_df.groupBy("year").count(), "year", "left")
        .select(
            "year",
            expr("leader AS top_distributor"),
            percent(TOP_SHARE).alias("top_share_pct"),
            (HHI_POINTS * SQUARED_SHARES.rounded(4, digitwise=True)).alias("hhi"),
            concentration_level(SQUARED_SHARES).alias("concentration_level"),
            expr("coalesce(count, 0) AS pending_renewals"),
        )
    )
