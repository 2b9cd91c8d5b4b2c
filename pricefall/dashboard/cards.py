"""Recommendation cards for pricing, campaigns and the sales channel, with supporting metrics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_number,
    from_json,
    lit,
    map_from_arrays,
)

from pricefall import policy
from pricefall.functions.exact import percent, ratio
from pricefall.functions.labels import (
    NOT_AVAILABLE,
    short_dollars,
    format_signed_percent,
)
from pricefall.functions.measures import COSTED_MARGIN, REVENUE_ROI
from pricefall.operators.campaigns import REDEMPTION_RATE, aggregate_campaigns_by_year
from pricefall.operators.dedupe import desc_with_tiebreakers, top, top_n_per_key
from pricefall.operators.digest import LedgerDigest
from pricefall.reports.channel import distributor_risk
from pricefall.reports.pricing import compute_product_positions
from pricefall.sources.star import Star

_CARD_TEXT_SCHEMA = "map<string, struct<tone string, title string, impact string, argument string, evidence array<string>>>"


@dataclass(frozen=True)
class RecommendationRule:
    """Rule for one card type. ``applies`` and ``dollars`` are SQL expressions; text templates use ``{field}``."""

    action: str
    tone: str
    applies: str
    dollars: str
    title: str
    impact: str
    argument: str
    evidence: tuple[str, ...]


@dataclass(frozen=True)
class CardCategory:
    """A card category: a SQL expression for the subject, the template fields, and rules in priority order."""

    name: str
    subject: str
    facts: Callable[[], dict[str, Column]]
    advice: tuple[RecommendationRule, ...]


PRICE_RULES = (
    RecommendationRule(
        action="Increase",
        tone="green",
        applies="action = 'INCREASE'",
        dollars="est_2pct_increase",
        title="Raise the price of {subject}",
        impact="+{amount} a year",
        argument="It sells {gap}% under the competitors at a healthy margin. A 2% increase keeps it below them.",
        evidence=(
            "Net price ${price} against ${rival_price} at competitors",
            "Margin {margin}%",
            "Revenue {revenue}",
        ),
    ),
    RecommendationRule(
        action="Review discounts",
        tone="amber",
        applies=f"action != 'MONITOR' AND costed_margin < {policy.THIN_MARGIN} * costed_revenue",
        dollars=f"{policy.THIN_MARGIN} * costed_revenue - costed_margin",
        title="Restore the margin of {subject}",
        impact="{amount} of margin short",
        argument=f"Its sales with a known cost earn {{costed_margin}}%, under {policy.THIN_MARGIN:.0%}.{{market}}",
        evidence=(
            "Net price ${price}",
            "Margin {costed_margin}% on {costed_revenue}",
            "Revenue {revenue}",
        ),
    ),
)

_CAMPAIGN_EVIDENCE = (
    "{roi}x revenue return",
    "{redemptions} redemptions cost {spend}",
    "Redemption rate {rate}",
)
CAMPAIGN_RULES = (
    RecommendationRule(
        action="Discontinue",
        tone="red",
        applies="net_revenue < rebate_amount",
        dollars="rebate_amount",
        title="End {subject}",
        impact="Save {amount}",
        argument="Its rebates cost more than the {revenue} of revenue on the sales that they were paid for.",
        evidence=_CAMPAIGN_EVIDENCE,
    ),
    RecommendationRule(
        action="Modify",
        tone="amber",
        applies=f"net_revenue < {policy.HIGH_ROI} * rebate_amount",
        dollars=f"rebate_amount - net_revenue / {policy.HIGH_ROI}",
        title="Cut the reward of {subject}",
        impact="Save {amount}",
        argument=f"At the same redemptions, ${{target}} instead of ${{reward}} would return {policy.HIGH_ROI}x.",
        evidence=_CAMPAIGN_EVIDENCE,
    ),
    RecommendationRule(
        action="Repeat",
        tone="green",
        applies="gross_margin > rebate_amount",
        dollars="gross_margin - rebate_amount",
        title="Run {subject} again",
        impact="{amount} of margin after rebates",
        argument="Its return is high, and the sales that it paid for earn more margin than their rebates cost.",
        evidence=_CAMPAIGN_EVIDENCE,
    ),
)

_CHANNEL_EVIDENCE = ("{share}% of revenue", "Growth {growth}", "Contract {contract}")
CHANNEL_RULES = (
    RecommendationRule(
        action="Incentivize",
        tone="amber",
        applies="risk = 'Concentration'",
        dollars=f"net_revenue * (1 - try_divide({policy.MAX_DISTRIBUTOR_SHARE}, share_pct))",
        title="Depend less on {subject}",
        impact="Shift {amount}",
        argument=f"It holds more than {policy.MAX_DISTRIBUTOR_SHARE}% of revenue. Offer the others a growth rebate.",
        evidence=_CHANNEL_EVIDENCE,
    ),
    RecommendationRule(
        action="Win back",
        tone="red",
        applies="risk = 'Declining'",
        dollars="prior_revenue - coalesce(net_revenue, 0)",
        title="Win back {subject}",
        impact="{amount} of revenue lost",
        argument="Its revenue changed by {growth} on the year before. Find out where that volume went.",
        evidence=_CHANNEL_EVIDENCE,
    ),
    RecommendationRule(
        action="Renew",
        tone="amber",
        applies="risk = 'Renewal'",
        dollars="net_revenue",
        title="Renew the contract of {subject}",
        impact="{amount} of revenue at stake",
        argument="It keeps buying, but its latest contract runs only to {renewal_month}.",
        evidence=_CHANNEL_EVIDENCE,
    ),
)


def _product_template_fields() -> dict[str, Column]:
    return {
        "gap": col("gap_pct"),
        "price": format_number("avg_net", 2),
        "rival_price": format_number("competitor_avg", 2),
        "market": expr(
            "coalesce(' Competitors ask $' || format_number(competitor_avg, 2) || '.', '')"
        ),
        "margin": expr("format_number(100 * avg_margin, 1)"),
        "costed_margin": percent(COSTED_MARGIN),
        "costed_revenue": short_dollars("costed_revenue"),
        "revenue": short_dollars("net_revenue"),
    }


def _campaign_template_fields() -> dict[str, Column]:
    return {
        "roi": REVENUE_ROI.rounded(1),
        "redemptions": format_number("redemptions", 0),
        "rate": concat(percent(REDEMPTION_RATE), lit("%")),
        "spend": short_dollars("rebate_amount"),
        "revenue": short_dollars("net_revenue"),
        "reward": ratio("rebate_amount", "redemptions").rounded(),
        "target": (ratio("net_revenue", "redemptions") / policy.HIGH_ROI).rounded(),
    }


def _account_template_fields() -> dict[str, Column]:
    return {
        "share": format_number("share_pct", 1),
        "growth": format_signed_percent(expr("CAST(growth_pct AS decimal(20, 1))")),
        "contract": expr(
            "coalesce(lower(contract_state) || ' (ends ' || renewal_month || ')', 'missing')"
        ),
        "renewal_month": col("renewal_month"),
    }


PRICE_CATEGORY = CardCategory(
    "price", "product_name", _product_template_fields, PRICE_RULES
)
CAMPAIGN_CATEGORY = CardCategory(
    "campaign",
    "concat_ws(' ', promo_name, '(' || promo_type || ')')",
    _campaign_template_fields,
    CAMPAIGN_RULES,
)
CHANNEL_CATEGORY = CardCategory(
    "channel", "distributor_name", _account_template_fields, CHANNEL_RULES
)


def build_recommendation_cards(
    sales: LedgerDigest, star: Star, year: int, max_per_action: int = 2
) -> DataFrame:
    """Return the year's top ``max_per_action`` cards for each action, ranked by dollar impact.

    ``sales`` must include the prior year, which is the baseline for distributor growth.
    """
    year_sales = sales.in_year(year)
    costed_cols = ("costed_revenue", "costed_margin")
    products = compute_product_positions(
        year_sales.by_product, star.products, star.competitors, *costed_cols
    )
    campaigns = aggregate_campaigns_by_year(year_sales.by_day, star.promotions)
    accounts = distributor_risk(
        sales.by_distributor, star.distributors, star.contracts, year
    )
    recommendations = (
        _select_top_recommendations(PRICE_CATEGORY, products, max_per_action)
        .union(
            _select_top_recommendations(CAMPAIGN_CATEGORY, campaigns, max_per_action)
        )
        .union(_select_top_recommendations(CHANNEL_CATEGORY, accounts, max_per_action))
    )
    templates = {
        rule.action: asdict(rule)
        for category in (PRICE_CATEGORY, CAMPAIGN_CATEGORY, CHANNEL_CATEGORY)
        for rule in category.advice
    }
    ranked = top(
        recommendations,
        desc_with_tiebreakers("impact_dollars", "action", "subject"),
        max_per_action * len(templates),
    )
    with_templates = ranked.withColumn(
        "advice",
        from_json(lit(json.dumps(templates)), _CARD_TEXT_SCHEMA)[col("action")],
    )
    return with_templates.selectExpr(
        "position",
        "topic",
        "subject",
        f"{_template_to_sql('advice.title')} AS title",
        "action",
        f"{_template_to_sql('advice.impact')} AS impact",
        "impact_dollars",
        "advice.tone",
        f"{_template_to_sql('advice.argument')} AS argument",
        f"transform(advice.evidence, item -> {_template_to_sql('item')}) AS evidence",
    )


def _select_top_recommendations(
    category: CardCategory, subjects: DataFrame, max_per_action: int
) -> DataFrame:
    """Apply the first matching rule to each subject and keep the top rows per action by positive dollar impact."""
    when_clauses = " ".join(
        f"WHEN {rule.applies} THEN struct('{rule.action}' AS action, double({rule.dollars}) AS dollars)"
        for rule in category.advice
    )
    scored = subjects.selectExpr(
        "*", f"{category.subject} AS subject", f"CASE {when_clauses} END AS verdict"
    )
    top_per_action = top_n_per_key(
        scored,
        ["verdict.action"],
        desc_with_tiebreakers("verdict.dollars", "subject"),
        max_per_action,
    )
    template_fields = {
        **category.facts(),
        "amount": short_dollars("verdict.dollars"),
        "subject": col("subject"),
    }
    field_values = array(*(field.cast("string") for field in template_fields.values()))
    return top_per_action.where("verdict.dollars > 0").select(
        lit(category.name).alias("topic"),
        "subject",
        "verdict.action",
        expr("round(verdict.dollars, 2) AS impact_dollars"),
        map_from_arrays(lit(list(template_fields)), field_values).alias("facts"),
    )


def _template_to_sql(template: str) -> str:
    """Build a SQL expression that fills a template's ``{field}`` placeholders from the row's ``facts`` map."""
    replace_expr = f"replace(text, '{{' || fact.key || '}}', coalesce(fact.value, '{NOT_AVAILABLE}'))"
    return f"aggregate(map_entries(facts), {template}, (text, fact) -> {replace_expr})"
