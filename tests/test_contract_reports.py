"""Test contract reports against hand-calculated results. A default sale is 90 lenses, $90 gross and $81 net."""

from datetime import date
from decimal import Decimal

from pricefall.reports import contracts
from pricefall.sources import schemas
from tests.support.tables import create_dataframe, sale


def create_contracts_df(spark, *terms):
    """Create a contracts DataFrame from (distributor, start date, end date, discount, commitment) tuples."""
    records = [
        (f"C{n}", buyer, None, start, end, None, *rest)
        for n, (buyer, start, end, *rest) in enumerate(terms, 1)
    ]
    return create_dataframe(spark, schemas.CONTRACTS, records)


def test_contract_starting_next_year_is_not_active(spark):
    ledger_df = create_dataframe(
        spark,
        schemas.LEDGER,
        [sale(n, distributor_id=f"D{n}", quantity_boxes=n) for n in (1, 2, 3, 4)] * 2,
    )
    contracts_df = create_contracts_df(
        spark,
        ("D1", "2026-01-01", "2027-12-31"),
        ("D2", "2024-01-01", "2025-12-30"),
        ("D2", "2026-02-01", "2027-12-31"),
        ("D3", "2024-01-01", "2025-12-31"),
        ("D4", "2025-12-31", "2026-05-01"),
    )
    assert set(contracts.renewal_exposure(ledger_df, contracts_df, 2025).collect()) == {
        ("No contract", None, 1, 81, 10),
        ("Expired", None, 1, 162, 20),
        ("Pending", date(2025, 12, 1), 1, 243, 30),
        ("Active", date(2026, 5, 1), 1, 324, 40),
    }


def test_leakage_is_discount_above_contract_rate_on_sale_date(spark):
    sales = [
        sale(1, "2025-03-31", discount_pct="0.15"),
        sale(2, "2025-03-31", discount_pct="0.15", quantity_boxes=2),
        sale(3, "2025-03-31", discount_pct="0.10"),
        sale(4, "2025-04-01", discount_pct="0.15"),
        sale(5, "2025-07-01", discount_pct="0.50"),
    ]
    contracts_df = create_contracts_df(
        spark,
        ("D1", "2025-01-01", "2025-05-31", "0.10"),
        ("D1", "2025-04-01", "2025-06-30", "0.14"),
    )
    assert set(
        contracts.contract_discount_leakage(
            create_dataframe(spark, schemas.LEDGER, sales * 2), contracts_df
        ).collect()
    ) == {
        ("D1", "C1", 3, Decimal("310.5"), 2, Decimal("13.5")),
        ("D1", "C2", 1, Decimal("76.5"), 1, Decimal("0.9")),
        ("D1", None, 1, 45, 0, 0),
    }


def test_commitment_is_prorated_to_ledger_date_range(spark):
    ledger_df = create_dataframe(
        spark,
        schemas.LEDGER,
        [sale(1, "2024-12-22"), sale(2, "2025-01-20", quantity_boxes=2)],
    )
    attainment_df = contracts.commitment_attainment(
        ledger_df,
        create_contracts_df(spark, ("D1", "2020-01-01", "2030-01-01", None, 3294)),
    )
    assert set(
        attainment_df.selectExpr(
            "year", "covered_days", "lenses", "round(target_lenses, 2)", "met"
        ).collect()
    ) == {
        (2024, 10, 90, 90, True),
        (2025, 20, 180, 180.49, False),
    }
