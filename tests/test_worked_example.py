"""End-to-end tests of pricing and reports on nine orders, with hand-calculated expected values.

These catch logic errors shared by a query and its reference SQL.
"""

from datetime import date
from decimal import Decimal

import pytest

from pricefall import Star
from pricefall.plans.queries import build_star_schema
from pricefall.reports import (
    channel,
    concentration,
    contracts,
    discounts,
    pricing,
    promotions,
    trends,
)
from tests.support.example import write_example
from tests.support.tables import collect_as_map


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    build_star_schema(spark, write_example(base_dir / "input"), str(base_dir / "star"))
    return Star.from_parquet(spark, str(base_dir / "star"))


def test_waterfall_and_rebates(star):
    amount_cols = "total_lenses, gross_revenue, net_revenue, gross_margin, margin_pct, rebate_amount, rebate_promo_id"
    sales_df = star.ledger.selectExpr(
        "transaction_id", f"concat_ws(' ', {amount_cols}) AS amounts"
    )
    assert collect_as_map(sales_df, "transaction_id", "amounts") == {
        "T1": "360 360.00 306.00 180.00 0.5882 0.00",
        "T2": "180 180.00 162.00 99.00 0.6111 0.00",
        "T3": "360 367.20 301.10 175.10 0.5815 100.00 M1",
        "T4": "180 183.60 159.73 96.73 0.6056 0.00",
        "T5": "12 97.92 86.17 50.17 0.5822 30.00 M4",
        "T6": "12 97.92 86.17 50.17 0.5822 20.00 M3",
        "T7": "6 24.00 22.08 7.68 0.3478 0.00",
        "T8": "6 24.48 22.28 7.88 0.3536 0.00",
        "T9": "180 270.00 243.00 135.00 0.5556 0.00",
    }


def test_quarterly_net_revenue(star):
    revenue = [
        str(row.net_revenue) for row in trends.quarterly_summary(star.ledger).collect()
    ]
    assert revenue == ["328.08", "405.00", "409.55", "245.90"]


def test_qoq_growth_has_null_prev_revenue_after_quarter_without_sales(star):
    growth_df = trends.family_qoq_growth(star.ledger).where("current_quarter = 3")
    assert collect_as_map(growth_df, "family", "prev_revenue") == {
        "Alpha": 162,
        "Beta": None,
        "Gamma": None,
    }


def test_market_positions(star):
    matrix_df = pricing.family_pricing_matrix(
        star.ledger, star.products, star.competitors
    )
    expected = {
        "Alpha": "Below Market",
        "Beta": "Above Market",
        "Gamma": "At Market",
        "Delta": "At Market",
    }
    assert collect_as_map(matrix_df, "family", "price_position") == expected


def test_pricing_recommendations_with_custom_increase(star):
    recommendations_df = pricing.pricing_recommendations(
        star.ledger, star.products, star.competitors, Decimal("0.025")
    )
    expected = {
        "Alpha": "INCREASE",
        "Beta": "MONITOR",
        "Gamma": "MARGIN_PRESSURE",
        "Delta": "HOLD",
    }
    assert collect_as_map(recommendations_df, "family", "recommendation") == expected
    assert recommendations_df.first().est_revenue_from_2_5pct_increase == 23


def test_promotion_roi_excludes_promotion_that_is_never_selected(star):
    roi_rows = promotions.promotion_roi(star.ledger, star.promotions).collect()
    assert [
        (row.promo_name, float(row.net_promo_roi), row.redemption_rate_pct)
        for row in roi_rows
    ] == [
        ("Full Year", 1.5, 100),
        ("First Fit", 0.8, 100),
        ("Change Over", 0.7, 100),
    ]
    summary_rows = promotions.promotion_summary(star.ledger, star.promotions).collect()
    assert [row.promo_name for row in summary_rows] == [
        row.promo_name for row in roi_rows
    ]


def test_unredeemed_sale_is_attributed_to_selected_promotion(star):
    funnel_df = promotions.redemption_funnel(star.ledger, star.promotions)
    assert collect_as_map(funnel_df, "promo_id", "redemption_rate") == {
        "M1": 0.5,
        "M2": None,
        "M3": 1,
        "M4": 1,
    }


def test_discount_bands(star):
    counts = collect_as_map(
        discounts.discount_distribution(star.ledger), "discount_band", "txn_count"
    )
    assert counts == {"< 10%": 2, "10-13%": 4, "13-15%": 1, "15-18%": 1, "18%+": 1}


def test_hhi_differs_between_rounded_and_unrounded_shares(star):
    assert concentration.concentration_hhi(star.ledger).first().hhi_index == 5880
    assert round(concentration.concentration_summary(star.ledger).first().hhi) == 5879


def test_weighted_contract_scorecard_price_index_matches_distributor_scorecard(star):
    weighted_df = channel.distributor_contract_scorecard(
        star.ledger, star.distributors, star.contracts, weighted=True
    )
    scorecard_df = channel.distributor_scorecard(star.ledger)
    expected_by_revenue = [("North", 87), ("South", 153), ("West", 345)]
    assert (
        weighted_df.select("distributor_name", "net_price_index").collect()
        == expected_by_revenue
    )
    assert (
        scorecard_df.select("distributor_name", "price_index").collect()
        == expected_by_revenue
    )


def test_contract_is_pending_on_last_day_of_renewal_horizon(star):
    renewals_df = contracts.contract_renewals(star.contracts, date(2025, 12, 31))
    assert collect_as_map(renewals_df, "distributor_id", "state") == {
        "D1": "Pending",
        "D2": "Expired",
    }
