"""Test queries on six synthetic sales against hand-calculated results, independent of any reference SQL.

    sale  date        product  buyer  lenses  list  discount  gross   net  margin  rebate
    A     2024-12-10  P1       North    1000  1.00       20%   1000   800     400
    B     2024-12-20  P9       West      500  2.00       10%   1000   900     700
    C     2025-01-10  P1       North    1000  1.00       10%   1000   900     500            duplicated
    D     2025-01-20  P9       South    2000  2.00       10%   4000  3600    2800            posted on 15 February
    E     2025-07-15  P1       North    2000  1.25       20%   2500  2000    1200  100 (M1)
    F     2025-10-15  P1       North    3000  1.25       16%   3750  3150    1950   80 (M2, though M1 takes precedence)

Both products belong to the Alpha family. P9 is no longer in the product catalog.
"""

from concurrent.futures import ThreadPoolExecutor
from math import sqrt

import pytest

from pricefall import catalog
from pricefall.models.elasticity import estimate_price_elasticity
from pricefall.reports.audits import audit_ledger_amounts
from pricefall.sources import schemas
from tests.support.example import write_example
from tests.support.tables import create_dataframe, order, sale

P9 = {"product_id": "P9", "product_name": "Alpha Plus", "list_price_per_lens": 2}
SOUTH_DISTRIBUTOR = {
    "distributor_id": "D2",
    "distributor_name": "South",
    "distributor_tier": "Tier 2",
}
WEST_DISTRIBUTOR = {
    "distributor_id": "D3",
    "distributor_name": "West",
    "distributor_tier": "Tier 3",
}
RAISED_LIST_PRICE = {"list_price_per_lens": "1.25"}


def make_lens_sale(txn_id, day, lenses, discount, **overrides):
    return sale(
        txn_id,
        day,
        quantity_boxes=lenses // 100,
        lenses_per_box=100,
        discount_pct=discount,
        **overrides,
    )


def update(update_id, month, contract_id, discount, is_deleted=False):
    changed_at = f"2026-{month:02}-15T00:00:00+00:00"
    return (
        update_id,
        changed_at,
        is_deleted,
        contract_id,
        "D1",
        "North",
        "2024-05-01",
        "2026-04-30",
        "Active",
        discount,
        1000,
    )


INPUT_TABLES = {
    "fact_transactions": [
        make_lens_sale("A", "2024-12-10", 1000, "0.20"),
        make_lens_sale("B", "2024-12-20", 500, "0.10", **P9, **WEST_DISTRIBUTOR),
        *[make_lens_sale("C", "2025-01-10", 1000, "0.10")] * 2,
        make_lens_sale(
            "D",
            "2025-01-20",
            2000,
            "0.10",
            **P9,
            **SOUTH_DISTRIBUTOR,
            posted_at="2025-02-15T08:00:00+00:00",
        ),
        make_lens_sale(
            "E",
            "2025-07-15",
            2000,
            "0.20",
            **RAISED_LIST_PRICE,
            rebate_promo_id="M1",
            rebate_amount=100,
        ),
        make_lens_sale(
            "F",
            "2025-10-15",
            3000,
            "0.16",
            **RAISED_LIST_PRICE,
            rebate_promo_id="M2",
            rebate_amount=80,
        ),
    ],
    "order_lines": [
        order("X", 1, "2025-06-30"),
        order(
            "X",
            2,
            "2025-07-01",
            quantity_boxes=10,
            discount_pct="0.20",
            price_uplift="0.05",
            redeemed=True,
        ),
    ],
    "reward_proposals": [(2, "M1", "Alpha", 60), (1, "M1", "Alpha", 10)],
    "contract_updates": [
        update(4, 1, "C1", "0.15"),
        update(3, 2, "C1", "0.17"),
        update(2, 2, "C1", "0.16"),
        update(1, 3, "C2", "0.10", is_deleted=True),
    ],
}
QUERY_OPTIONS = {
    "family_deep_dive": {"family": "Alpha"},
    "distributor_name_match": {"terms": ["rth", "West", "west"]},
}

# Query name -> (columns to select, row filter, expected rows in sorted order).
EXPECTED_RESULTS = {
    "quarterly_kpis": (
        "*",
        "quarter = 1",
        [(2025, 1, 2, 4000, 5400, 6000, 1.35, 10, 3800, 63, 0, 0)],
    ),
    "monthly_trend": (
        "*",
        "month = 1",
        [(2025, 1, 5400, 4000, 0.1, (2 * 0.5556 + 0.7778) / 3, 0, 1.35)],
    ),
    "monthly_price_realization": (
        "*",
        "year = 2024",
        [(2024, 12, "Dec", 1.1333, 1.3333, 15, 1500, 1700)],
    ),
    "family_deep_dive": (
        "*",
        "year = 2024",
        [(2024, "Dec", 12, 2, 1500, 1.3, 15, 63.9, 0, 0, 1700)],
    ),
    "price_change_impact": (
        "*",
        "year = 2025",
        [(2025, "Alpha", 1.35, 1.03, -3200 / 135, 4000, 5000, 25)],
    ),
    "rolling_product_price": (
        "* EXCEPT (transaction_date)",
        "change_pct > 0",
        [("P1", 1000, 0.9, 0.8, 12.5)],
    ),
    "price_increase_scenarios": (
        "*",
        "volume = 2000 AND increase_pct = 5",
        [(2025, "P9", 5, 3600, 2000, 180, 1.89)],
    ),
    "top_price_actions": (
        "avg_net, est_2pct_increase, gap_label, action",
        "true",
        [(0.93, 155, "+15.5%", "INCREASE")],
    ),
    "competitor_benchmark": (
        "*",
        "true",
        [("Sphere", "Daily", 12250, 100, 8.25 / 7, 2, 1.1, -7.1)],
    ),
    "family_summary": (
        "volume, avg_list, price_position",
        "true",
        [(10500, 9.5 / 7, "Above Market")],
    ),
    "product_price_bands": (
        "*",
        "txn_count > 1",
        [(2025, "P1", 3, 0.9, 1, 1.05, 15, 100)],
    ),
    "pocket_margin_cube": (
        "txn_count, discounts, pocket_revenue, pocket_margin, pocket_price",
        "grouped_by = 'total'",
        [(6, 1900, 11170, 7370, 11170 / 9500)],
    ),
    "price_volume_mix_bridge": (
        "*",
        "true",
        [("Alpha", 2025, 1700, 9650, 1250, 1700 * 13 / 3, -2000 / 3, 0)],
    ),
    "like_for_like_price_index": (
        "month, matched_products, price_index",
        "month IN (1, 10, 12)",
        [
            (1, 2, 100 * sqrt(18 / 17 * 45 / 44)),
            (10, 0, 100 * sqrt(18 / 17 * 45 / 44)),
            (12, 0, 100),
        ],
    ),
    "discount_compliance": (
        "*",
        "distributor_id = 'D1'",
        [("D1", 2, 1, 2, 0, 0.152, 0.15, 0.002)],
    ),
    "discount_ceiling_recovery": (
        "year, distributor_tier, recoverable_revenue",
        "year = 2025",
        [(2025, "Tier 1", 50)],
    ),
    "approx_discount_percentiles": (
        "txn_count, p50",
        "quarter = 4",
        [(1, 0.1), (1, 0.16), (1, 0.2)],
    ),
    "distributor_growth": (
        "*",
        "year = 2025",
        [("D1", 2025, 6950, 800, 768.75), ("D2", 2025, 3600, None, None)],
    ),
    "distributor_retention": (
        "*",
        "true",
        [(2025, 1700, 1, -900, 0, 5250, 1, 3600, 9650, 6050 / 17)],
    ),
    "growth_rebate": (
        "quarter, prior_revenue, rebate",
        "rebate > 0",
        [(1, 800, 9.2), (4, 2000, 9.5)],
    ),
    "distributor_risk": (
        "distributor_id, share_pct, growth_pct, contract_state, risk",
        "distributor_id > 'D1'",
        [
            ("D2", 360_000 / 10550, None, "Expired", "Concentration"),
            ("D3", 0, -100, None, "Declining"),
        ],
    ),
    "distributor_pareto": (
        "position, distributor_id, cumulative_share_pct",
        "year = 2025",
        [(1, "D1", 605_000 / 9650), (2, "D2", 100)],
    ),
    "distributor_name_match": (
        "*",
        "true",
        [("West", "D3", 1, 1, 1, 900), ("rth", "D1", 5, 0, 1, 7750)],
    ),
    "market_concentration_trend": (
        "hhi, top_distributor_id, top_share_pct",
        "quarter = 1",
        [(6800, "D2", 80)],
    ),
    "eligible_promotions": (
        "promo_id, precedence, reward_amount",
        "true",
        [("M1", 1, 100), ("M2", 2, 80)],
    ),
    "promotion_collisions": ("*", "true", [("M2", "M1", 2, 5150, 2, 40)]),
    "rebate_restructure_savings": (
        "*",
        "true",
        [("M1", "Alpha", 1, 100, 60, 60, 40), ("M2", "Alpha", 1, 80, None, 80, 0)],
    ),
    "audit_rebates": (
        "*",
        "true",
        [("E", "M1", "M1", "ok", 100, 0), ("F", "M2", "M1", "outranked", 80, -20)],
    ),
    "audit_star_integrity": (
        "*",
        "rows_failed > 0",
        [("repeated_transaction", 7, 1), ("unknown_product", 7, 2)],
    ),
    "month_end_completeness": ("*", "month = 1", [(2025, 1, 4500, 20, 20, 100, 15)]),
    "number_transactions": (
        "*",
        "sequence_no > 5",
        [("F", 6, "TXN-000006", "2025-10-15", "Q4")],
    ),
    "dataset_profile": (
        "transactions, families, asp, rebated_share",
        "true",
        [(7, 4, 12250 / 10500, 2 / 7)],
    ),
    "trend_feed": ("*", "rebate = 80", [(2025, "quarterly", 4, "Q4", 3150, 80, 1.05)]),
    "product_feed": (
        "*",
        "year = 2024",
        [(2024, 1, "Alpha", "Sphere", "Daily", 1, 1.3, 15, 63.9, 1.1, 1700, "p")],
    ),
    "daily_lens_comparison": (
        "*",
        "year = 2024",
        [(2024, "Alpha", "Sphere", 1.3, 1.1, 2, True)],
    ),
    "promotion_feed": (
        "promo_name, spend, redemption_pct, roi",
        "true",
        [("Come Back", 80, None, 39.4), ("First Fit", 100, 100, 20)],
    ),
    "distributor_feed": (
        "*",
        "share_pct > 60",
        [(2025, "North", "Tier 1", 65.9, 85, "below", 14, 58.3, "+769%")],
    ),
    "overview_kpis": (
        "*",
        "year = 2025",
        [(2025, 3150, 57.5, 1.05, -22.2, 80, -20, 3, 10550, "$0.0M", 5, 9000)],
    ),
    "promotion_kpis": ("*", "true", [(2025, 2, 180, 5150, 28.6, 100, 100)]),
    "channel_kpis": (
        "*",
        "year = 2025",
        [(2025, "North", 65.9, 5504, "HIGHLY CONCENTRATED", 1)],
    ),
    "key_findings": (
        "kind, subject, value",
        "year = 2025",
        [
            ("lowest_redemption", "M1", 100),
            ("lowest_roi", "M1", 20),
            ("price_rise", "Alpha", -3200 / 135),
            ("top_share", "North", 695_000 / 10550),
            ("widest_gap", "Alpha One", 12.5),
        ],
    ),
    "written_insights": (
        "kind, evidence",
        "year = 2025",
        [
            ("lowest_redemption", 100),
            ("lowest_roi", 1900),
            ("price_rise", 25),
            ("top_share", 10_000 * (6950**2 + 3600**2) / 10550**2),
            ("widest_gap", 347.5),
        ],
    ),
    "refresh_monthly_summary": (
        "*",
        "month = 1",
        [(2025, 1, "Alpha", 2, 3000, 4500, 0, 1.5, 1, 0)],
    ),
    "merge_contract_updates": (
        "contract_id, contracted_discount, last_update_id",
        "true",
        [("C1", 0.17, 3)],
    ),
    "contract_term_history": (
        "contract_id, version, month(valid_from), month(valid_to), contracted_discount",
        "true",
        [("C1", 1, None, 2, 0.15), ("C1", 2, 2, None, 0.17), ("C2", 1, None, 3, 0.1)],
    ),
    "stream_price_orders": (
        "revision, net_revenue, rebate_amount",
        "true",
        [(1, 162, 0), (2, 756, 100)],
    ),
    "stream_current_orders": ("*", "true", [("P1", 2025, 7, 1, 10, 1)]),
    "stream_discount_alerts": (
        "*",
        "true",
        [("X", 2, "D1", "Tier 1", 0.2, 0.18, 0.02)],
    ),
    "stream_promotion_spend": (
        "promo_id, spend_to_date, roi_to_date",
        "true",
        [("M1", 100, 20), ("M2", 80, 39.375)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since small queries spend most of their time waiting."""
    data_dir = write_example(tmp_path_factory.mktemp("six_sales"), **INPUT_TABLES)

    def run_query(name):
        columns, row_filter, _ = EXPECTED_RESULTS[name]
        result_df = catalog.queries()[name](
            spark.newSession(), data_dir, **QUERY_OPTIONS.get(name, {})
        )
        return sorted(
            map(
                tuple,
                result_df.where(row_filter).selectExpr(*columns.split(", ")).collect(),
            )
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(name, results):
    assert results[name].result() == [
        pytest.approx(row) for row in EXPECTED_RESULTS[name][2]
    ]


def test_recovers_known_elasticity_regardless_of_buyer_order_size(spark):
    sales = [
        sale(
            (buyer, price),
            distributor_id=buyer,
            net_price_per_lens=level * price,
            total_lenses=size * 36 // price**2,
        )
        for buyer, level, size in (("small", 1, 1), ("large", 5, 700))
        for price in (1, 2, 3)
    ]
    (row,) = estimate_price_elasticity(
        create_dataframe(spark, schemas.LEDGER, [*sales, *sales, sale("alone")])
    ).collect()
    assert tuple(row) == pytest.approx(("Alpha", 2, 6, -2, 100 / 1.02 - 100))


def test_flags_only_amounts_outside_rounding_tolerance(spark):
    # The rounding tolerance for 1,000 lenses is $0.06.
    sales = [
        make_lens_sale(gross, "2025-01-10", 1000, "0.10", gross_revenue=gross)
        for gross in ("1000.06", "1000.07", "999.94")
    ]
    flagged_df = audit_ledger_amounts(
        create_dataframe(spark, schemas.LEDGER, sales * 2)
    )
    assert flagged_df.select(
        "transaction_id", "checked_column", "expected_value"
    ).collect() == [("1000.07", "gross_revenue", 1000)]
