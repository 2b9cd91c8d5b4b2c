"""Next year's list prices and campaign rewards, chosen for the most margin after rebates.

Every product and promotion gets a candidate for each whole percent, valued by what the models expect if the
base year repeated itself. Leaving things as they are is always a candidate, so no choice is expected to lose.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    isnull,
    least,
    lit,
    nullifzero,
    when,
)

from pricefall import policy
from pricefall.models.elasticity import estimate_price_elasticity
from pricefall.models.redemption import INPUT_COLUMNS, RedemptionModel, promoted_sales
from pricefall.operators.benchmarks import COMPETITOR_PRICE, with_benchmark
from pricefall.operators.dedupe import (
    first_per_key,
    deduplicate_sales,
    materialize_deduplicated_sales,
)
from pricefall.operators.periods import filter_sales_by_year
from pricefall.operators.tallies import aggregate_measures
from pricefall.reports.promotions import promotion_lift
from pricefall.session import run_concurrently
from pricefall.sources.scratch import materialize
from pricefall.sources.star import Star

# Sales count at which a family's elasticity or a promotion's lift is weighted equally with the pooled estimate.
_PRIOR_WEIGHT = 500

_LEDGER_COLUMNS = (
    "transaction_date",
    "product_id",
    "family",
    "replacement",
    "distributor_id",
    "distributor_tier",
    "quantity_boxes",
    "total_lenses",
    "net_price_per_lens",
    "net_revenue",
    "gross_margin",
    "rebate_amount",
    "rebate_promo_id",
)


@dataclass(frozen=True)
class ChangeLimits:
    """The maximum decrease and increase to propose, in whole percent. The models extrapolate poorly to large changes."""

    cut: int
    rise: int

    def __post_init__(self) -> None:
        if not (0 <= self.cut < 100 and self.rise >= 0):
            raise ValueError(
                "The largest cut must be 0 to 99 percent, and the largest rise 0 or more."
            )


PRICE_LIMITS = ChangeLimits(cut=5, rise=5)
REWARD_LIMITS = ChangeLimits(cut=50, rise=25)


def optimize(
    star: Star,
    base_year: int,
    price_limits: ChangeLimits = PRICE_LIMITS,
    reward_limits: ChangeLimits = REWARD_LIMITS,
) -> DataFrame:
    """Return one recommendation per listed product and promotion with sales in ``base_year``, by descending gain.

    ``limited_by`` is 'nothing' only for an unconstrained optimum. Otherwise it names the binding constraint
    ('largest cut', 'largest rise', 'market price') or why a price could not be evaluated ('unknown cost', 'no net sales').
    """
    ledger = materialize_deduplicated_sales(star.ledger, *_LEDGER_COLUMNS)
    elasticities, lifts, redemption_model = run_concurrently(
        star.spark,
        lambda: materialize(estimate_price_elasticity(ledger)),
        lambda: materialize(promotion_lift(ledger, star.promotions)),
        lambda: RedemptionModel.fit(promoted_sales(ledger, star.promotions)),
    )
    base_sales = filter_sales_by_year(ledger, base_year)
    prices = optimize_list_prices(
        base_sales, star.products, star.competitors, elasticities, price_limits
    )
    rewards = optimize_rewards(
        base_sales, star.promotions, redemption_model, lifts, reward_limits
    )
    return prices.unionByName(rewards).orderBy(desc("gain"), "lever", "subject_id")


def optimize_list_prices(
    base_sales: DataFrame,
    products: DataFrame,
    competitors: DataFrame,
    elasticities: DataFrame,
    limits: ChangeLimits = PRICE_LIMITS,
) -> DataFrame:
    """Select the list price that maximises expected margin for each listed product.

    Volume and rebates scale with the family's elasticity. An increase may not push the net price above the
    market price. Products without a cost or net sales keep their current price and have null margins.
    """
    sales = deduplicate_sales(
        base_sales, "product_id", "total_lenses", "net_revenue", "rebate_amount"
    )
    pooled_elasticity = elasticities.selectExpr(
        "coalesce(sum(observations * elasticity) / sum(observations), 0)"
    ).scalar()
    skip_reason = when(isnull("cogs_per_lens"), "unknown cost").when(
        expr("total_lenses <= 0 OR net_revenue <= 0"), "no net sales"
    )
    product_sales = (
        aggregate_measures(sales, "product_id")
        .join(with_benchmark(products, competitors), "product_id")
        .join(elasticities, "family", "left")
        .withColumn(
            "elasticity",
            least(
                _shrink_estimate("elasticity", "observations", pooled_elasticity),
                lit(0),
            ),
        )
        .withColumns(
            {
                "rival_price": nullifzero(COMPETITOR_PRICE.value()),
                "obstacle": skip_reason,
            }
        )
    )
    market_constraint_sql = f"factor * net_revenue <= {1 + policy.MARKET_TOLERANCE} * rival_price * total_lenses"
    margin_sql = "response * (factor * net_revenue - cogs_per_lens * total_lenses - rebate_amount)"
    competitor_note_sql = "'competitors at $' || format_number(rival_price, 2)"
    candidates = (
        _with_candidates(product_sales, limits)
        .where(
            f"change_pct = 0 OR obstacle IS NULL AND (change_pct < 0 OR rival_price IS NULL OR {market_constraint_sql})"
        )
        .selectExpr(
            "'price' AS lever",
            "product_id AS subject_id",
            "product_name AS subject",
            "double(list_price_per_lens) AS current_value",
            "round(list_price_per_lens * factor, 4) AS proposed_value",
            "change_pct",
            "power(factor, elasticity) AS response",
            f"if(obstacle IS NULL, {margin_sql}, NULL) AS expected_margin",
            f"concat_ws(', ', format_string('elasticity %.2f', elasticity), {competitor_note_sql}) AS basis",
            "obstacle",
        )
    )
    return _select_best_candidates(candidates, limits)


def optimize_rewards(
    base_sales: DataFrame,
    promotions: DataFrame,
    model: RedemptionModel,
    lifts: DataFrame,
    limits: ChangeLimits = REWARD_LIMITS,
) -> DataFrame:
    """Select the reward that maximises expected margin for a rerun of each promotion.

    The reward affects the redemption probability. Incremental sales, measured by the promotion's lift, are
    assumed to scale with redemptions; baseline sales stay constant.
    """
    grouped_sales = (
        promoted_sales(base_sales, promotions, "gross_margin")
        .groupBy("promo_id", *INPUT_COLUMNS)
        .agg(
            expr("count(*) AS sales"),
            expr("double(coalesce(sum(gross_margin), 0)) AS margin"),
        )
    )
    scenarios = _with_candidates(grouped_sales, limits).withColumns(
        {
            "current_value": expr("double(reward_amount)"),
            "reward_amount": expr("round(reward_amount * factor, 2)"),
        }
    )
    outcomes = (
        model.score(scenarios)
        .groupBy(
            "promo_id",
            "current_value",
            "change_pct",
            expr("reward_amount AS proposed_value"),
        )
        .agg(
            expr("sum(sales) AS sales"),
            expr("sum(margin) AS margin"),
            expr("sum(sales * probability) AS redemptions"),
        )
    )
    valid_lifts = lifts.where("incremental_revenue IS NOT NULL AND promoted_during > 0")
    pooled_lift = valid_lifts.selectExpr(
        "coalesce(sum(incremental_revenue) / sum(promoted_during), 0)"
    ).scalar()
    basis_format = "'%.0f%% would redeem, %.1f%% of its sales are due to it'"
    candidates = (
        outcomes.join(promotions.select("promo_id", "promo_name"), "promo_id")
        .join(valid_lifts, "promo_id", "left")
        .withColumn(
            "lift",
            _shrink_estimate(
                "incremental_revenue / promoted_during", "sales", pooled_lift
            ),
        )
        .selectExpr(
            "*",
            "least(greatest(lift, 0), 1) AS caused",
            f"coalesce(try_divide(redemptions, {_baseline_value_sql('redemptions', 'promo_id')}), 1) AS response",
        )
        .selectExpr(
            "'reward' AS lever",
            "promo_id AS subject_id",
            "promo_name AS subject",
            "current_value",
            "proposed_value",
            "change_pct",
            "response",
            "margin * (1 - caused + caused * response) - redemptions * proposed_value AS expected_margin",
            f"format_string({basis_format}, 100 * redemptions / sales, 100 * caused) AS basis",
            "string(NULL) AS obstacle",
        )
    )
    return _select_best_candidates(candidates, limits)


def _shrink_estimate(estimate_sql: str, count_column: str, prior: Column) -> Column:
    """Shrink an estimate toward ``prior``, more strongly for smaller sample sizes."""
    weight = expr(f"{count_column} / ({count_column} + {_PRIOR_WEIGHT})")
    return coalesce(weight * expr(estimate_sql) + (1 - weight) * prior, prior)


def _baseline_value_sql(column: str, partition_key: str) -> str:
    """Build a SQL window expression for the value of ``column`` in each partition's no-change candidate."""
    return (
        f"max(if(change_pct = 0, {column}, NULL)) OVER (PARTITION BY {partition_key})"
    )


def _with_candidates(df: DataFrame, limits: ChangeLimits) -> DataFrame:
    candidates = df.selectExpr(
        "*", f"explode(sequence({-limits.cut}, {limits.rise})) AS change_pct"
    )
    return candidates.selectExpr("*", "1 + change_pct / 100 AS factor")


def _select_best_candidates(candidates: DataFrame, limits: ChangeLimits) -> DataFrame:
    """Select each subject's highest-margin candidate and compare it with the baseline. Ties go to the smallest change."""
    with_baseline = candidates.selectExpr(
        "*",
        f"{_baseline_value_sql('expected_margin', 'subject_id')} AS current_margin",
        "max(change_pct) OVER (PARTITION BY subject_id) AS highest_allowed",
    )
    best_candidates = first_per_key(
        with_baseline,
        ["subject_id"],
        [desc("expected_margin"), F.abs("change_pct"), "change_pct"],
    )
    binding_constraint_sql = f"""
        CASE change_pct
            WHEN {-limits.cut} THEN 'largest cut'
            WHEN {limits.rise} THEN 'largest rise'
            WHEN highest_allowed THEN 'market price'
            ELSE 'nothing'
        END
    """
    proposal_columns = (
        "lever",
        "subject_id",
        "subject",
        "current_value",
        "proposed_value",
        "change_pct",
    )
    return best_candidates.selectExpr(
        *proposal_columns,
        "round(100 * (response - 1), 2) AS response_pct",
        "round(current_margin, 2) AS current_margin",
        "round(expected_margin, 2) AS expected_margin",
        "coalesce(round(expected_margin - current_margin, 2), 0) AS gain",
        f"coalesce(obstacle, {binding_constraint_sql}) AS limited_by",
        "basis",
    )
