"""A synthetic dataset of nine orders, small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

from tests.support.tables import order, write_data_dir

DIMENSIONS = {
    "dim_products": [
        ("P1", "Alpha One", "Alpha", "Sphere", "Daily", "1.00", "0.35"),
        ("P2", "Beta Two", "Beta", "Toric", "Monthly", "8.00", "3.00"),
        ("P3", "Gamma Three", "Gamma", "Sphere", "Bi-weekly", "4.00", "2.40"),
        ("P4", "Delta Four", "Delta", "Toric", "Daily", "1.50", "0.60"),
    ],
    "dim_distributors": [
        ("D1", "North", "Tier 1", "Coast"),
        ("D2", "South", "Tier 2", "Coast"),
        ("D3", "West", "Tier 3", "Hills"),
    ],
    "dim_promotions": [
        ("M1", "First Fit", ["Alpha"], "New Fit", 100, "2025-07-01", "2025-12-31", 1),
        ("M2", "Come Back", ["Alpha"], "Repurchase", 80, "2025-07-01", "2025-12-31", 2),
        ("M3", "Full Year", ["Beta"], "Annual", 20, "2025-10-01", "2025-12-31", 3),
        ("M4", "Change Over", ["Beta"], "Switch", 30, "2025-08-01", "2025-11-30", 4),
    ],
    "dim_contracts": [
        ("C1", "D1", "North", "2024-05-01", "2026-04-30", "Active", "0.15", 1000),
        ("C2", "D2", "South", "2024-09-01", "2025-08-31", "Active", "0.10", 500),
    ],
    "dim_competitors": [
        ("Rival A", "Maker", "Sphere", "Daily", "1.00"),
        ("Rival B", "Maker", "Sphere", "Daily", "1.20"),
        ("Rival C", "Maker", "Toric", "Monthly", "6.00"),
        ("Rival D", "Maker", "Toric", "Daily", "1.35"),
    ],
}

_ORDER_DETAIL_COLUMNS = (
    "product_id",
    "distributor_id",
    "quantity_boxes",
    "discount_pct",
    "redeemed",
)
ORDERS = [
    order(
        transaction_id,
        1,
        day,
        price_uplift="0.02",
        **dict(zip(_ORDER_DETAIL_COLUMNS, details)),
    )
    for transaction_id, day, *details in [
        ("T1", "2025-01-15", "P1", "D1", 4, "0.15", False),
        ("T2", "2025-06-30", "P1", "D2", 2, "0.10", True),
        ("T3", "2025-07-01", "P1", "D1", 4, "0.18", True),
        ("T4", "2025-12-31", "P1", "D1", 2, "0.13", False),
        ("T5", "2025-09-30", "P2", "D2", 2, "0.12", True),
        ("T6", "2025-10-01", "P2", "D2", 2, "0.12", True),
        ("T7", "2025-03-10", "P3", "D3", 1, "0.08", False),
        ("T8", "2025-08-10", "P3", "D3", 1, "0.09", False),
        ("T9", "2025-05-05", "P4", "D1", 2, "0.10", False),
    ]
]


def write_example(data_dir: Path, **overrides: list) -> str:
    """Write the example dataset to ``data_dir`` and return its path. Keyword arguments override tables by name."""
    return write_data_dir(
        data_dir, **{**DIMENSIONS, "order_lines": ORDERS, **overrides}
    )
