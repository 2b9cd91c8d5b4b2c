"""Compact dashboard payload for the frontend, containing only the displayed fields under abbreviated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricefall.dashboard.cards import build_recommendation_cards
from pricefall.dashboard.document import build_sections
from pricefall.operators.digest import LedgerDigest
from pricefall.session import run_concurrently
from pricefall.sources.scratch import materialize
from pricefall.sources.star import Star

# Maps each section's frontend keys to their source expressions. Colours are abbreviated to g, a or r.
SHORT_KEYS = {
    "quarterly": {"q": "label", "r": "revenue", "rb": "rebate", "a": "asp"},
    "monthly": {"m": "label", "a": "asp"},
    "products": {
        "n": "label",
        "t": "lens_type",
        "rp": "replacement",
        "lp": "family_list_price",
        "np": "net_price",
        "d": "discount_pct",
        "mg": "margin_pct",
        "cp": "competitor_price",
        "rv": "revenue",
        "ps": "position_code",
    },
    "promos": {
        "n": "promo_name",
        "t": "promo_type",
        "rw": "reward",
        "rd": "redemptions",
        "sp": "spend",
        "ir": "revenue",
        "rt": "redemption_pct",
        "roi": "roi",
        "s": "status",
    },
    "distributors": {
        "n": "distributor_name",
        "ti": "distributor_tier",
        "sh": "share_pct",
        "ix": "price_index",
        "dc": "discount_pct",
        "mg": "margin_pct",
        "gr": "growth_label",
        "ct": "contract_state",
        "rn": "renewal_month",
        "rk": "risk",
        "rc": "left(severity, 1)",
    },
    "insights": {"t": "headline", "d": "detail"},
    "recommendations": {
        "t": "title",
        "a": "action",
        "im": "impact",
        "c": "left(tone, 1)",
        "d": "argument",
        "e": "evidence",
    },
}


def build_compact_sections(
    sales: LedgerDigest, star: Star, year: int
) -> dict[str, DataFrame]:
    """Build the dashboard sections with abbreviated keys, using the rendered cards as the recommendations section."""
    sections, cards = run_concurrently(
        star.spark,
        lambda: build_sections(sales, star, year),
        lambda: materialize(build_recommendation_cards(sales, star, year)),
    )
    display_sections = {**sections, "recommendations": cards}
    return {
        name: display_sections[name].selectExpr(
            *(f"{expr} AS {key}" for key, expr in key_map.items()), "position"
        )
        for name, key_map in SHORT_KEYS.items()
    }
