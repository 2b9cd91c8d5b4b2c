"""Classification rules for discounts, prices, campaigns, channels and contracts.

Each rule returns the first matching category. Comparisons with null never match, so missing values fall
through to the last category unless documented otherwise. Default thresholds come from :mod:`pricefall.policy`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from pricefall import policy
from pricefall.functions.exact import Ratio

HHI_POINTS = 10_000

ROI_LABELS = ("High ROI", "Moderate", "Below Target")
TRAFFIC_LIGHTS = ("g", "a", "r")

DiscountRanges = Mapping[str, tuple[Decimal, Decimal]]


def lookup_rule(
    rules: Mapping[str, object], key_col: str, default: object = None
) -> Column:
    """Look up the value of ``key_col`` in a small rule mapping, falling back to ``default``."""
    lookup_expr = lit(default)
    for key, value in rules.items():
        lookup_expr = when(col(key_col) == key, value).otherwise(lookup_expr)
    return lookup_expr


def discount_floor(
    tier_col: str, ranges: DiscountRanges = policy.TIER_DISCOUNT_RANGES
) -> Column:
    """Return the minimum discount for a tier, or null if the tier has no configured range."""
    return lookup_rule({name: low for name, (low, _) in ranges.items()}, tier_col)


def discount_ceiling(
    tier_col: str, ranges: DiscountRanges = policy.TIER_DISCOUNT_RANGES
) -> Column:
    """Return the maximum discount for a tier, or null if the tier has no configured range."""
    return lookup_rule({name: high for name, (_, high) in ranges.items()}, tier_col)


def discount_band(
    discount: str, edges: Sequence[int] = policy.DISCOUNT_BAND_EDGES
) -> Column:
    """Bucket a discount into bands like ``< 10%``, ``10-13%`` and ``18%+``, given ascending percentage edges."""

    def is_below(edge: int) -> Column:
        return expr(f"{discount} < {Decimal(edge) / 100}")

    band = when(is_below(edges[0]), f"< {edges[0]}%")
    for low, high in pairwise(edges):
        band = band.when(is_below(high), f"{low}-{high}%")
    return band.otherwise(f"{edges[-1]}%+")


def price_position(
    price: Ratio,
    benchmark: Ratio,
    default: str = "At Market",
    tolerance: Decimal = policy.MARKET_TOLERANCE,
) -> Column:
    """Classify a price as below, above or at the competitor benchmark."""
    return (
        when(price < benchmark * (1 - tolerance), "Below Market")
        .when(price > benchmark * (1 + tolerance), "Above Market")
        .otherwise(default)
    )


def recommend_price_action(
    price: Ratio,
    benchmark: Ratio,
    margin: Ratio,
    tolerance: Decimal = policy.ACTION_TOLERANCE,
    healthy_margin: Decimal = policy.HEALTHY_MARGIN,
    thin_margin: Decimal = policy.THIN_MARGIN,
) -> Column:
    """Recommend a pricing action.

    Increase a below-market price with a healthy margin, monitor an above-market price, flag a thin margin,
    and otherwise hold.
    """
    return (
        when(
            (price < benchmark * (1 - tolerance)) & (margin > healthy_margin),
            "INCREASE",
        )
        .when(price > benchmark * (1 + tolerance), "MONITOR")
        .when(margin < thin_margin, "MARGIN_PRESSURE")
        .otherwise("HOLD")
    )


def concentration_level(
    squared_shares: Ratio,
    high: int = policy.HIGH_CONCENTRATION,
    moderate: int = policy.MODERATE_CONCENTRATION,
) -> Column:
    """Classify a sum of squared market shares (1 for a monopoly) using thresholds in HHI points."""
    return (
        when(squared_shares > Fraction(high, HHI_POINTS), "HIGHLY CONCENTRATED")
        .when(
            squared_shares > Fraction(moderate, HHI_POINTS), "MODERATELY CONCENTRATED"
        )
        .otherwise("COMPETITIVE")
    )


def classify_roi(
    revenue_roi: Ratio,
    labels: Sequence[str] = ROI_LABELS,
    high: Decimal = policy.HIGH_ROI,
    moderate: Decimal = policy.MODERATE_ROI,
) -> Column:
    """Classify revenue per rebate dollar using three labels, ordered best to worst."""
    high_label, moderate_label, low_label = labels
    return (
        when(revenue_roi >= high, high_label)
        .when(revenue_roi >= moderate, moderate_label)
        .otherwise(low_label)
    )


def price_index_band(
    index: str, par: tuple[int, int] = policy.PAR_INDEX_RANGE
) -> Column:
    """Classify a price index as ``below``, ``par`` or ``above`` the portfolio price; null if the index is null."""
    value = expr(index)
    return (
        when(value < par[0], "below")
        .when(value > par[1], "above")
        .when(value.isNotNull(), "par")
    )


def contract_state(
    days_left: Column, horizon_days: int = policy.RENEWAL_HORIZON_DAYS
) -> Column:
    """Classify a contract as ``Expired``, ``Pending`` (up for renewal) or ``Active``; null if there is no contract."""
    return (
        when(days_left < 0, "Expired")
        .when(days_left <= horizon_days, "Pending")
        .when(days_left.isNotNull(), "Active")
    )
