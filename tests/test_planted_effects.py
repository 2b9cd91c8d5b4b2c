"""Test that reports detect known effects injected into synthetic data. A default sale is 90 lenses and $81."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from pricefall.reports import promotions
from pricefall.reports.acquisition import promotion_buyer_acquisition
from pricefall.reports.cannibalization import price_change_cannibalization
from pricefall.reports.parity import audit_price_parity
from pricefall.sources import schemas
from tests.support.tables import create_dataframe, sale


def date_from_offset(day_offset):
    return date(2024, 1, 1) + timedelta(day_offset)


def test_attributes_25_percent_of_lift_to_pull_forward(spark):
    # The control family sells 1, 2 and 3 boxes a day before, during and after the promotion. Alpha's baseline
    # is five times that, but it sells 4 more boxes a day during the promotion and 1 fewer afterwards.
    boxes = {"Other": (1, 2, 3), "Alpha": (5, 14, 14)}
    sales = [
        sale(
            (family, n),
            date_from_offset(n),
            family=family,
            quantity_boxes=boxes[family][n // 10],
        )
        for family in boxes
        for n in range(30)
    ]
    sales[45] |= {"rebate_promo_id": "M", "rebate_amount": 810}
    ledger_df = create_dataframe(spark, schemas.LEDGER, sales * 2)
    promotion_rows = [
        (
            "M",
            "Fits",
            ["Alpha"],
            None,
            1,
            date_from_offset(10),
            date_from_offset(19),
            1,
        ),
        ("L", "Late", [], None, 1, date_from_offset(20), date_from_offset(25), 2),
    ]
    promotions_df = create_dataframe(spark, schemas.PROMOTIONS, promotion_rows)
    (row,) = promotions.promotion_pull_forward(ledger_df, promotions_df).collect()
    assert (row.promo_id, *row[-4:]) == ("M", 40 * 81, 10 * 81, 30 * 81, 25)
    assert promotions.promotion_lift(ledger_df, promotions_df).where(
        "promo_id = 'M'"
    ).first()[-3:] == (40 * 81, 810, 4)


def test_detects_cannibalization_after_price_increase(spark):
    # Market volume doubles from April. The repriced product sells 5 boxes a month below trend, its sibling 3 above.
    boxes = {"dearer": (10, 15), "sibling": (4, 11), "unrelated": (7, 14)}
    sales = [
        sale(
            (product, month),
            date(2025, month, 9),
            product_id=product,
            quantity_boxes=boxes[product][month > 3],
        )
        | {
            "list_price_per_lens": (
                {"dearer": "1.01", "sibling": "1.0099"}.get(product, 1)
                if month > 3
                else 1
            )
        }
        for product in boxes
        for month in range(1, 7)
    ]
    products = [
        (name, name, None, "Toric" if name == "unrelated" else "Sphere", "Daily")
        for name in boxes
    ]
    tables = create_dataframe(spark, schemas.LEDGER, sales * 2), create_dataframe(
        spark, schemas.PRODUCTS, products
    )
    (row,) = price_change_cannibalization(*tables).collect()
    assert (row.product_id, row.month_start, row.price_change_pct) == (
        "dearer",
        date(2025, 4, 1),
        1,
    )
    assert row[-4:] == (15 * 90, 9 * 90, 9 * 90, 0)


def test_classifies_buyers_at_180_day_boundary(spark):
    def make_sale(buyer, day_offset, **overrides):
        return sale(
            (buyer, day_offset),
            date_from_offset(day_offset),
            distributor_id=buyer,
            **overrides
        )

    rebate = {"rebate_promo_id": "M", "rebate_amount": 10}
    sales = [
        *(
            make_sale("loyal", 20),
            make_sale("loyal", 200, **rebate),
            make_sale("loyal", 380),
        ),
        *(
            make_sale("lapsed", 19),
            make_sale("lapsed", 200, **rebate),
            make_sale("lapsed", 381),
        ),
        *(
            make_sale("won over", 100, family="Beta"),
            make_sale("won over", 202, **rebate),
        ),
        *(make_sale("early", 0), make_sale("early", 179, **rebate)),
    ]
    acquisition_df = promotion_buyer_acquisition(
        create_dataframe(spark, schemas.LEDGER, sales * 2)
    )
    assert set(
        acquisition_df.select(
            "buyer_kind", "redemptions", "followed", "repurchase_rate"
        ).collect()
    ) == {
        ("existing", 1, 1, 1),
        ("new", 1, 1, 0),
        ("switched", 1, 0, None),
        ("unknown", 1, 1, 0),
    }


def test_price_parity_compares_only_with_other_buyers_in_same_tier(spark):
    def make_sale(txn_id, buyer, day_offset, price, **overrides):
        return sale(
            txn_id,
            date_from_offset(day_offset),
            distributor_id=buyer,
            net_price_per_lens=price,
            **overrides
        )

    sales = [
        make_sale("too old", "B", 9, "0.10"),
        make_sale("first peer", "B", 10, "0.99"),
        make_sale("best peer", "C", 11, "0.99"),
        make_sale("last peer", "C", 40, "1.02"),
        make_sale("other tier", "D", 40, "0.10", distributor_tier="Tier 2"),
        make_sale("bargain", "A", 40, "0.50"),
        make_sale("on the limit", "A", 40, "1.03"),
        make_sale("dear", "A", 40, "1.0301"),
    ]
    flagged_df = audit_price_parity(
        create_dataframe(spark, schemas.LEDGER, sales * 2), 30, 0.97, 1.03
    ).where("distributor_id = 'A'")
    assert [(row.transaction_id, *row[5:]) for row in sorted(flagged_df.collect())] == [
        ("bargain", 3, 1, "below", -45, Decimal("0.99"), "best peer"),
        ("dear", 3, 1, "above", pytest.approx(2.709), Decimal("0.99"), "best peer"),
    ]
