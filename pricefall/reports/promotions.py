"""Rebate campaign reports: eligibility, redemption, cost and ROI."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from pricefall import policy
from pricefall.functions.exact import Ratio, percent, ratio
from pricefall.functions.measures import IS_REBATED, NET_ROI, REBATED_SHARE, REVENUE_ROI
from pricefall.functions.ratings import lookup_rule
from pricefall.operators.attribution import (
    with_eligible_promotions,
    with_winning_promotion,
)
from pricefall.operators.campaigns import CAMPAIGN_KEYS
from pricefall.operators.dedupe import (
    desc_with_tiebreakers,
    latest_per_key,
    deduplicate_sales,
)
from pricefall.operators.orders import get_latest_orders
from pricefall.operators.periods import get_ledger_period
from pricefall.operators.tallies import aggregate_measures, measure_aggregates
from pricefall.sources.scratch import materialize

REBATE_PROMO_ID_SQL = "rebate_promo_id AS promo_id"


def promotion_roi(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute the ROI of each campaign in ``promotions`` from the sales that reference it, highest first.

    Usually only redeemed sales reference a promotion, so ``redemption_rate_pct`` stays near 100.
    See :func:`redemption_funnel` for the rate among all sales that could have redeemed.
    """
    promo_totals = aggregate_measures(ledger, REBATE_PROMO_ID_SQL).join(
        promotions, "promo_id"
    )
    return (
        aggregate_measures(
            promo_totals, *CAMPAIGN_KEYS, "reward_amount AS reward_per_redemption"
        )
        .select(
            *CAMPAIGN_KEYS,
            "reward_per_redemption",
            expr("txn_count AS total_txns"),
            expr("rebated_count AS redeemed_txns"),
            percent(REBATED_SHARE).alias("redemption_rate_pct"),
            expr("round(net_revenue) AS total_net_revenue"),
            expr("round(rebate_amount) AS total_rebate_cost"),
            REVENUE_ROI.rounded(1).alias("revenue_to_rebate_ratio"),
            expr("round(gross_margin) AS gross_margin_after_cogs"),
            NET_ROI.rounded(1).alias("net_promo_roi"),
        )
        .orderBy(
            desc_with_tiebreakers(
                "net_promo_roi", *CAMPAIGN_KEYS, "reward_per_redemption"
            )
        )
    )


def promotion_summary(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return unrounded cost, revenue, margin and ROI of all paid rebates, per campaign.

    Rebates with no matching promotion are grouped under null campaign keys.
    """
    rebate_totals = aggregate_measures(
        ledger.where(IS_REBATED), REBATE_PROMO_ID_SQL
    ).join(promotions, "promo_id", "left")
    return (
        aggregate_measures(rebate_totals, *CAMPAIGN_KEYS)
        .select(
            *CAMPAIGN_KEYS,
            expr("txn_count AS redemptions"),
            "net_revenue",
            expr("rebate_amount AS rebate_cost"),
            "gross_margin",
            REVENUE_ROI.value().alias("revenue_roi"),
            NET_ROI.value().alias("net_roi"),
        )
        .orderBy(desc_with_tiebreakers("net_roi", *CAMPAIGN_KEYS))
    )


def eligible_promotions(
    order_lines: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return every promotion that each open order qualifies for. Only the one with ``precedence`` 1 can pay out."""
    orders = (
        get_latest_orders(order_lines)
        .where("quantity_boxes > 0")
        .join(products, "product_id")
    )
    return with_eligible_promotions(orders, promotions).selectExpr(
        "transaction_id",
        "promo_id",
        "transaction_date",
        "family",
        "precedence",
        "reward_amount",
    )


def redemption_funnel(
    ledger: DataFrame,
    promotions: DataFrame,
    expected_rates: Mapping[str, Decimal] = policy.EXPECTED_REDEMPTION_RATES,
) -> DataFrame:
    """Count eligible, attributed and redeemed sales per promotion, with actual and expected redemption rates."""
    funnel = (
        with_eligible_promotions(
            aggregate_measures(ledger, "family", "transaction_date"), promotions
        )
        .groupBy("promo_id")
        .agg(
            expr("sum(txn_count) AS eligible"),
            expr("sum(txn_count) FILTER (WHERE precedence = 1) AS attributed"),
            expr("sum(rebated_count) FILTER (WHERE precedence = 1) AS redeemed"),
        )
    )
    return promotions.join(funnel, "promo_id", "left").select(
        "promo_id",
        "promo_type",
        *(
            expr(f"coalesce({stage}, 0) AS {stage}")
            for stage in ("eligible", "attributed", "redeemed")
        ),
        ratio("redeemed", "attributed").value().alias("redemption_rate"),
        lookup_rule(expected_rates, "promo_type", policy.DEFAULT_REDEMPTION_RATE).alias(
            "expected_rate"
        ),
    )


def promotion_collisions(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate the eligible sales that each promotion lost, by winning promotion. Sales are deduplicated.

    ``cost_of_priority`` is the extra cost of the winning reward on redeemed sales. Where it is large,
    swapping the two priorities would save that amount.
    """
    sales = deduplicate_sales(
        ledger, "family", "transaction_date", "net_revenue", "rebate_amount"
    )
    daily_totals = aggregate_measures(sales, "family", "transaction_date")
    attributed = with_winning_promotion(daily_totals, promotions, "inner").selectExpr(
        *daily_totals.columns,
        "promo_id AS winning_promo_id",
        "reward_amount AS winning_reward",
    )
    return (
        with_eligible_promotions(attributed, promotions)
        .where("precedence > 1")
        .groupBy("promo_id", "winning_promo_id")
        .agg(
            expr("sum(txn_count) AS lost_sales"),
            expr("sum(net_revenue) AS net_revenue"),
            expr("sum(rebated_count) AS redeemed"),
            expr(
                "sum(rebated_count * (winning_reward - reward_amount)) AS cost_of_priority"
            ),
        )
    )


def rebate_restructure_savings(ledger: DataFrame, proposals: DataFrame) -> DataFrame:
    """Estimate savings from the latest proposed reward per promotion and family, assuming unchanged redemptions."""
    join_keys = ["promo_id", "family"]
    return (
        aggregate_measures(ledger.where(IS_REBATED), REBATE_PROMO_ID_SQL, "family")
        .join(latest_per_key(proposals, join_keys, "proposal_id"), join_keys, "left")
        .selectExpr(
            *join_keys,
            "txn_count AS redemptions",
            "rebate_amount AS paid",
            "proposed_reward",
            "coalesce(txn_count * proposed_reward, rebate_amount) AS proposed_cost",
            "paid - proposed_cost AS savings",
        )
    )


def promotion_lift(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Estimate each campaign's incremental revenue using difference-in-differences. Sales are deduplicated.

    The counterfactual assumes that promoted families would have grown at the same rate as all other families from
    the preceding period of equal length. Campaigns are excluded unless the ledger covers both periods.
    """
    sales = deduplicate_sales(
        ledger,
        "transaction_date",
        "family",
        REBATE_PROMO_ID_SQL,
        "net_revenue",
        "rebate_amount",
    )
    daily_totals = materialize(
        aggregate_measures(sales, "transaction_date", "family", "promo_id")
    )
    revenue = _aggregate_revenue_by_period(
        daily_totals.drop("promo_id"), promotions, ["before", "during"]
    )
    return revenue.join(
        aggregate_measures(daily_totals, "promo_id"), "promo_id", "left"
    ).select(
        *revenue.columns,
        _difference_in_differences("during").value().alias("incremental_revenue"),
        expr("coalesce(rebate_amount, 0) AS rebate_cost"),
        (_difference_in_differences("during") / "rebate_amount")
        .value()
        .alias("incremental_roi"),
    )


def promotion_pull_forward(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Estimate each campaign's post-promotion dip and its lift net of that dip. Sales are deduplicated.

    Lift and dip are both measured as in :func:`promotion_lift`, the dip over as many days as the campaign ran.
    Campaigns are excluded unless the ledger covers all three periods.
    """
    sales = deduplicate_sales(ledger, "transaction_date", "family", "net_revenue")
    daily_totals = materialize(aggregate_measures(sales, "transaction_date", "family"))
    lift = _difference_in_differences("during")
    dip = -1 * _difference_in_differences("after")
    return _aggregate_revenue_by_period(
        daily_totals, promotions, ["before", "during", "after"]
    ).withColumns(
        {
            "incremental_revenue": lift.value(),
            "dip_revenue": dip.value(),
            "net_incremental_revenue": _difference_in_differences(
                "during", "after"
            ).value(),
            # Dip and lift share a denominator, so only their numerators need dividing.
            "pull_forward_pct": when(lift > 0, 100 * ratio(dip.top, lift.top).value()),
        }
    )


def _difference_in_differences(*periods: str) -> Ratio:
    """Return the promoted families' revenue in ``periods`` minus the counterfactual from the control group's trend."""
    promoted, control = (
        " + ".join(f"{group}_{period}" for period in periods)
        for group in ("promoted", "control")
    )
    return promoted - ratio(control, "control_before") * "promoted_before"


def _aggregate_revenue_by_period(
    daily_totals: DataFrame, promotions: DataFrame, periods: list[str]
) -> DataFrame:
    """Sum promoted and control revenue per campaign over consecutive periods; the second is the campaign itself."""
    ledger_start, ledger_end = (
        lit(day).cast("date") for day in get_ledger_period(daily_totals)
    )
    measurable_promotions = promotions.selectExpr(
        "*",
        "datediff(end_date, start_date) + 1 AS days",
        "date_sub(start_date, days) AS first_day",
        f"date_add(first_day, {len(periods)} * days - 1) AS last_day",
    ).where(
        (col("days") > 0)
        & (col("first_day") >= ledger_start)
        & (col("last_day") <= ledger_end)
    )
    pivot_conditions = {
        f"{group}_{period}": f"promoted = {group == 'promoted'} AND period = {index}"
        for group in ("promoted", "control")
        for index, period in enumerate(periods)
    }
    return (
        measurable_promotions.selectExpr(
            "*", "explode(sequence(first_day, last_day)) AS transaction_date"
        )
        .join(daily_totals.where("family IS NOT NULL"), "transaction_date", "left")
        .selectExpr(
            "*",
            "array_contains(eligible_families, family) IS TRUE AS promoted",
            "datediff(transaction_date, first_day) div days AS period",
        )
        .groupBy("promo_id")
        .agg(
            *(
                expr(f"coalesce(sum(if({condition}, net_revenue, 0)), 0) AS {name}")
                for name, condition in pivot_conditions.items()
            )
        )
    )


def promotion_roi_intervals(ledger: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute a confidence interval for each promotion's revenue per rebate dollar. Sales are deduplicated.

    The standard error of the ratio comes from the delta method, which needs only five exact sums, so the
    bounds are deterministic. An approximate Student's t quantile widens the interval for small samples.
    """
    sums = (
        get_paid_rebates(ledger, "net_revenue")
        .groupBy("promo_id")
        .agg(
            *measure_aggregates(["txn_count", "net_revenue", "rebate_amount"]),
            expr("sum(net_revenue * net_revenue) AS revenue_squares"),
            expr("sum(net_revenue * rebate_amount) AS cross_products"),
            expr("sum(rebate_amount * rebate_amount) AS rebate_squares"),
        )
        .withColumn("roi", REVENUE_ROI.value())
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    # Approximate Student's t quantile with the first terms of the Cornish-Fisher expansion.
    t_quantile_sql = f"{z}D + {(z**3 + z) / 4}D / freedom + {(5 * z**5 + 16 * z**3 + 3 * z) / 96}D / freedom / freedom"
    intervals = sums.selectExpr(
        "*",
        "nullif(txn_count - 1, 0) AS freedom",
        "greatest(revenue_squares - 2 * roi * cross_products + roi * roi * rebate_squares, 0) AS residual_squares",
        f"({t_quantile_sql}) * sqrt(residual_squares * txn_count / freedom) / rebate_amount AS half_width",
    )
    return intervals.selectExpr(
        "promo_id",
        "txn_count AS redemptions",
        "roi AS revenue_roi",
        "roi - half_width AS roi_low",
        "roi + half_width AS roi_high",
    )


def get_paid_rebates(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated rebated sales that reference a promotion, with their ``promo_id`` and ``rebate_amount``."""
    rebated_sales = ledger.where(f"{IS_REBATED} AND rebate_promo_id IS NOT NULL")
    return deduplicate_sales(
        rebated_sales, REBATE_PROMO_ID_SQL, "rebate_amount", *columns
    )
