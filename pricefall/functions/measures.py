"""Measure definitions shared across reports.

Base measures are additive (sums and counts), so they roll up from a fine grain to a coarser one. Every
mean, price and ROI is a ratio of two additive measures. This lets one ledger scan feed many reports, and
lets a stored summary be updated incrementally without rereading historical sales.
"""

from __future__ import annotations

from pricefall.functions.exact import money_sum, rate_sum, ratio

IS_REBATED = "rebate_amount > 0"

_SUM = "sum({})".format
_COUNT = "count({})".format


def _sum_costed_revenue(revenue: str, margin: str) -> str:
    """Return SQL to sum revenue for sales with a meaningful margin: positive revenue and a known cost."""
    return money_sum(f"if({revenue} > 0 AND {margin} IS NOT NULL, {revenue}, NULL)")


def _sum_costed_margin(revenue: str, margin: str) -> str:
    return money_sum(f"if({revenue} > 0, {margin}, NULL)")


# Maps each additive measure to its aggregate function and source ledger columns.
AGGREGATIONS = {
    "txn_count": (_COUNT, "*"),
    "rebated_count": ("count_if({} > 0)".format, "rebate_amount"),
    "total_lenses": (_SUM, "total_lenses"),
    "gross_revenue": (money_sum, "gross_revenue"),
    "net_revenue": (money_sum, "net_revenue"),
    "gross_margin": (money_sum, "gross_margin"),
    "rebate_amount": (money_sum, "rebate_amount"),
    "list_price_sum": (rate_sum, "list_price_per_lens"),
    "list_price_count": (_COUNT, "list_price_per_lens"),
    "net_price_sum": (rate_sum, "net_price_per_lens"),
    "net_price_count": (_COUNT, "net_price_per_lens"),
    "discount_sum": (rate_sum, "discount_pct"),
    "discount_count": (_COUNT, "discount_pct"),
    "margin_sum": (rate_sum, "margin_pct"),
    "margin_count": (_COUNT, "margin_pct"),
    "costed_revenue": (_sum_costed_revenue, "net_revenue", "gross_margin"),
    "costed_margin": (_sum_costed_margin, "net_revenue", "gross_margin"),
}

# Volume-weighted measures. ASP is the average selling price per lens.
ASP = ratio("net_revenue", "total_lenses")
WEIGHTED_LIST_PRICE = ratio("gross_revenue", "total_lenses")
REALIZATION = ratio("net_revenue", "gross_revenue")
COSTED_MARGIN = ratio("costed_margin", "costed_revenue")

# Unweighted measures: every sale counts equally, regardless of size.
MEAN_LIST_PRICE = ratio("list_price_sum", "list_price_count")
MEAN_NET_PRICE = ratio("net_price_sum", "net_price_count")
MEAN_DISCOUNT = ratio("discount_sum", "discount_count")
MEAN_MARGIN = ratio("margin_sum", "margin_count")
REBATED_SHARE = ratio("rebated_count", "txn_count")

# Return per rebate dollar, measured as revenue and as margin net of the rebate.
REVENUE_ROI = ratio("net_revenue", "rebate_amount")
NET_ROI = ratio("gross_margin - rebate_amount", "rebate_amount")

# These require the ``total`` column added by :func:`pricefall.operators.tallies.with_total`.
REVENUE_SHARE = ratio("net_revenue", "total.net_revenue")
PORTFOLIO_ASP = ratio("total.net_revenue", "total.total_lenses")
