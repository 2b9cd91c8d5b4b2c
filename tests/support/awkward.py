"""Generate a synthetic dataset full of edge cases and data quality problems.

Values have low cardinality, so ties, zero sums and exact threshold values are common. Every nullable column
contains some nulls, a third of the rows are skewed to one distributor, and foreign keys are often orphaned.
"""

from __future__ import annotations

import csv
import io
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

from pricefall import policy
from pricefall.sources import schemas
from pricefall.sources.schemas import Table
from tests.support.tables import create_arrow_table, order, sale, write_data_dir

FAMILIES = [policy.FLAGSHIP_FAMILY, "Alpha", "alpha", "L'Étoile", 'Be"ta, Inc', None]
LENS_TYPES = ["Sphere", "Toric", "toric", None]
SCHEDULES = ["Daily", "Daily", "Monthly", None]
TIERS = ["Tier 1", "Tier 2", "Tier 3", "Provisional", None]
REGIONS = ["Coast", "Hills", None]
NAMES = [
    "Grand Wholesale",
    "grand wholesale ",
    "Optik & Söhne",
    'Óptica "Gr", Sur',
    "#1 眼鏡 👓",
    "Two\nLines\\",
    " ",
]
PRICES = ["0.97", "1.00", "1.0001", "1.03", "2.50"]
DISCOUNTS = [
    "0",
    "0",
    "0.08",
    "0.10",
    "0.12",
    "0.13",
    "0.15",
    "0.18",
    "0.1805",
    "0.5",
    "1",
    None,
]
DAYS = [
    date(year, month, day)
    for year in (2022, 2024, 2025)
    for month, day in [
        (1, 1),
        (2, 28),
        (3, 31),
        (4, 1),
        (6, 30),
        (7, 1),
        (7, 28),
        (7, 29),
        (9, 29),
        (12, 31),
    ]
]
MAX_DATE = date(9999, 12, 31)

# Synthetic field values, deliberately malformed for the tests.
MALFORMED_CSV_VALUES = [
    "",
    '""',
    "n/a",
    "1e3",
    "+1",
    " 1",
    "1.",
    ".5",
    "1.50000",
    "1.00001",
    "-0",
    "007",
    "3000000000",
    '"12"',
]
MALFORMED_CSV_VALUES += [
    "2025-02-30",
    "2025-2-3",
    "0000-01-01",
    "2025-01-01 ",
    'un"quoted',
    '"open',
    '"a"b',
    "a,b",
    "١٢",
    "9" * 45,
]


def write_edge_case_dataset(data_dir: Path, seed: int = 1, num_sales: int = 400) -> str:
    """Write all tables to ``data_dir`` and return its path."""
    rng = Random(seed)
    tables = {
        "dim_products": _generate_products(rng),
        "dim_distributors": [
            (f"D{index}", rng.choice(NAMES), rng.choice(TIERS), rng.choice(REGIONS))
            for index in range(9)
        ],
        "dim_promotions": _generate_promotions(rng),
        "dim_contracts": [_generate_contract(rng, index) for index in range(24)],
        "dim_competitors": [
            (
                "Rival",
                None,
                rng.choice(LENS_TYPES),
                rng.choice(SCHEDULES),
                rng.choice([*PRICES, "0", None]),
            )
            for _ in range(14)
        ],
        "fact_transactions": _shuffle_with_duplicates(
            rng, [_generate_sale(rng, index) for index in range(num_sales)]
        ),
        "order_lines": _shuffle_with_duplicates(
            rng, _generate_orders(rng, range(num_sales * 3 // 4, num_sales * 5 // 4))
        ),
        "contract_updates": _shuffle_with_duplicates(
            rng, _generate_contract_updates(rng)
        ),
        "reward_proposals": [
            (
                index,
                f"M{rng.randrange(13)}",
                rng.choice(FAMILIES[:-1]),
                rng.choice([0, 20, 99]),
            )
            for index in range(30)
        ],
    }
    dimension_lines = [
        line
        for table in schemas.DIMENSIONS
        for line in _generate_csv_lines(rng, table, tables[table.name])
    ]
    dimension_lines.append(("notes.txt", "not a dimension"))
    ledger_lines = _generate_csv_lines(rng, schemas.LEDGER, tables["fact_transactions"])
    return write_data_dir(
        data_dir,
        **tables,
        fact_csv_lines=[(index, *line) for index, line in enumerate(ledger_lines)],
        dim_csv_lines=[(index, *line) for index, line in enumerate(dimension_lines)],
    )


def _generate_products(rng: Random) -> list[tuple]:
    choice = rng.choice
    return [
        (
            f"P{n}",
            f"Lens {n % 5}",
            choice(FAMILIES),
            choice(LENS_TYPES),
            choice(SCHEDULES),
            choice(PRICES),
            _random_cost(rng),
        )
        for n in range(10)
    ]


def _generate_promotions(rng: Random) -> list[tuple]:
    family_lists = [
        None,
        [],
        *(rng.choices([*FAMILIES, "Unknown"], k=3) for _ in range(10)),
    ]
    return [
        (
            f"M{index}",
            f"Campaign {index % 4}",
            families,
            rng.choice(["New Fit", "Switch", "Referral", None]),
            rng.choice([0, 30, 30, "60.50"]),
            *_random_date_range(rng),
            priority,
        )
        for index, (families, priority) in enumerate(
            zip(family_lists, rng.sample(range(-3, 40), len(family_lists)))
        )
    ]


def _generate_contract(rng: Random, index: int) -> tuple:
    choice = rng.choice
    terms = (
        choice(["Active", "Expired", None]),
        choice(["0.10", "0.1305", None]),
        choice([0, 365, 100_000, None]),
    )
    return (
        f"C{index}",
        _pick_distributor_id(rng) or "D0",
        choice([*NAMES, None]),
        *_random_date_range(rng),
        *terms,
    )


def _generate_contract_updates(rng: Random) -> list[tuple]:
    versions = [
        _generate_contract(rng, rng.choice([0, 0, 0, 1, 2, 30, 31])) for _ in range(12)
    ]
    timestamps = [f"2026-{month:02}-01T00:00:00+00:00" for month in range(1, 13)]
    return [
        (index, rng.choice(timestamps), rng.random() < 0.2, *rng.choice(versions))
        for index in range(80)
    ]


def _generate_sale(rng: Random, index: int) -> dict:
    choice = rng.choice
    day = choice(DAYS)
    posting_delay = timedelta(
        days=choice([-1, 0, 0, 0, 1, 15, 20, 21, 400]), microseconds=choice([-1, 0])
    )
    return sale(
        f"T{index}",
        day,
        product_id=f"P{choice([0, 0, 0, 1, 1, 2, 3, 4, 5, 99])}",
        product_name=f"Lens {choice('01')}",
        family=choice(FAMILIES),
        lens_type=choice(LENS_TYPES),
        replacement=choice(SCHEDULES),
        distributor_id=_pick_distributor_id(rng),
        distributor_name=choice([*NAMES, None]),
        distributor_tier=choice(TIERS),
        region=choice(REGIONS),
        quantity_boxes=choice([-1, -1, 0, 1, 1, 1, 2, 5]),
        list_price_per_lens=choice(PRICES),
        discount_pct=choice(DISCOUNTS),
        cogs_per_lens=_random_cost(rng),
        rebate_amount=choice([0, 0, 0, 30, 30, "60.50", -30]),
        rebate_promo_id=choice(
            [None, None, f"M{rng.randrange(13)}", f"M{rng.randrange(13)}"]
        ),
        posted_at=datetime.combine(day, time(), UTC) + posting_delay,
        **choice(
            [
                {},
                {},
                {},
                {},
                {"net_revenue": 90},
                {"total_lenses": 6},
                {"month": 5},
                {"gross_margin": None},
            ]
        ),
    )


def _generate_orders(rng: Random, indices: range) -> list[dict]:
    choice = rng.choice
    return [
        order(
            f"T{index}",
            revision,
            choice(DAYS[-8:]).isoformat(),
            product_id=choice([*(f"P{n}" for n in range(10)), "p1", None]),
            distributor_id=_pick_distributor_id(rng),
            quantity_boxes=choice([1, 1, 1, 3, 3, 7, 40_000_000, 0, -1, None]),
            discount_pct=choice([*DISCOUNTS, "-0.01", "15"]),
            price_uplift=choice(["0.0125", "0.03", "0", "-2", None]),
            redeemed=choice([True, True, False, None]),
        )
        for index in indices
        for revision in rng.sample(range(1, 5), choice([1, 1, 2, 3]))
    ]


def _generate_csv_lines(
    rng: Random, table: Table, records: list
) -> list[tuple[str, str]]:
    columns = [name for name in table.columns if name not in ("priority", "posted_at")]
    lines = [",".join(columns), ""]
    for row in create_arrow_table(table, records).to_pylist():
        fields = [_format_csv_field(row[name]) for name in columns]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_CSV_VALUES)
        lines.append(",".join(fields))
    return [
        (f"{table.name}.csv", line) for line in _shuffle_with_duplicates(rng, lines)
    ]


def _format_csv_field(value: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow([value, None])
    return buffer.getvalue().removesuffix(",\r\n")


def _shuffle_with_duplicates(rng: Random, rows: list) -> list:
    """Return the rows in random order, with a 10% sample duplicated and the first row repeated many times."""
    rows_with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 20)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _pick_distributor_id(rng: Random) -> str | None:
    return (
        "D0"
        if rng.random() < 1 / 3
        else rng.choice([*(f"D{n}" for n in range(1, 8)), "D99", "d1 ", None])
    )


def _random_cost(rng: Random) -> str | None:
    return rng.choice(["0.30", "0.45", "0.55", None])


def _random_date_range(rng: Random) -> tuple[date, date]:
    start, end = sorted(rng.choices(DAYS, k=2))
    return rng.choice(
        [(start, end)] * 4
        + [(end, start), (end, end), (start, MAX_DATE), (end, date(2026, 4, 30))]
    )
