"""Test the iterative models against plain-Python reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from pricefall import Star, policy
from pricefall.models import queries, scaling
from pricefall.models.outliers import find_discount_outliers
from pricefall.sources import schemas
from tests.support.tables import (
    create_dataframe,
    collect_as_map,
    read_rows,
    sale,
    read_deduplicated_sales,
)


def sum_by_key(pairs):
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def compute_geary_khamis_levels(data_dir, max_iterations):
    sales = [
        (
            row["distributor_id"],
            row["product_id"],
            row["total_lenses"],
            float(row["net_revenue"]),
        )
        for row in read_deduplicated_sales(data_dir)
        if row["distributor_id"] and row["total_lenses"] > 0 and row["net_revenue"] > 0
    ]
    volumes = sum_by_key((product, lenses) for _, product, lenses, _ in sales)
    spend = sum_by_key((buyer, revenue) for buyer, _, _, revenue in sales)
    levels = dict.fromkeys(spend, 1.0)
    for _ in range(max_iterations):
        values = sum_by_key(
            (product, revenue / levels[buyer]) for buyer, product, _, revenue in sales
        )
        reference_spend = sum_by_key(
            (buyer, lenses * values[product] / volumes[product])
            for buyer, product, lenses, _ in sales
        )
        previous_levels, levels = levels, {
            buyer: spend[buyer] / reference_spend[buyer] for buyer in spend
        }
        if all(abs(levels[buyer] - previous_levels[buyer]) <= 1e-9 for buyer in levels):
            break
    return {buyer: 100 * level for buyer, level in levels.items()}


def test_price_index(spark, data_dir):
    index = collect_as_map(
        queries.mix_adjusted_price_index(spark, data_dir),
        "distributor_id",
        "price_index",
    )
    assert index == pytest.approx(compute_geary_khamis_levels(data_dir, 100), rel=1e-12)


def test_price_index_stops_at_max_iterations(spark, awkward_dir):
    index_df = scaling.compute_mix_adjusted_price_index(
        Star.from_parquet(spark, awkward_dir).ledger, max_iterations=1
    )
    expected = compute_geary_khamis_levels(awkward_dir, 1)
    assert collect_as_map(index_df, "distributor_id", "price_index") == pytest.approx(
        expected, rel=1e-12
    )


def test_commitment_plan(spark, data_dir):
    sorted_contracts = sorted(
        read_rows(data_dir, schemas.CONTRACTS),
        key=lambda row: (row["end_date"], row["contract_id"]),
    )
    commitments = {
        buyer: contract["annual_volume_commitment"]
        for buyer, contract in {
            row["distributor_id"]: row for row in sorted_contracts
        }.items()
        if (contract["annual_volume_commitment"] or 0) > 0
        and contract["end_date"] > policy.REPORTING_DATE
    }
    plan = past_volumes = sum_by_key(
        ((row["distributor_id"], row["family"]), row["total_lenses"])
        for row in read_deduplicated_sales(data_dir)
        if row["distributor_id"] in commitments
        and row["family"]
        and row["total_lenses"] > 0
    )

    def sum_by_axis(cells, axis):
        return sum_by_key((cell[axis], lenses) for cell, lenses in cells.items())

    def scale_to_targets(cells, axis, target_totals):
        current_totals = sum_by_axis(cells, axis)
        return {
            cell: lenses * target_totals[cell[axis]] / current_totals[cell[axis]]
            for cell, lenses in cells.items()
        }

    total_commitment = sum(commitments[buyer] for buyer in sum_by_axis(past_volumes, 0))
    targets = {
        family: lenses * total_commitment / past_volumes.total()
        for family, lenses in sum_by_axis(past_volumes, 1).items()
    }
    for _ in range(30):
        plan = scale_to_targets(scale_to_targets(plan, 1, targets), 0, commitments)
        if all(
            abs(lenses / targets[family] - 1) <= 1e-9
            for family, lenses in sum_by_axis(plan, 1).items()
        ):
            break
    rows = queries.allocate_commitments(spark, data_dir).collect()
    assert {
        (row.distributor_id, row.family): row.past_lenses for row in rows
    } == past_volumes
    assert {
        (row.distributor_id, row.family): row.planned_lenses for row in rows
    } == pytest.approx(plan, rel=1e-12)


@pytest.mark.parametrize("cap", [30, 25])
def test_share_targets(spark, data_dir, cap):
    markets = defaultdict(dict)
    revenue = sum_by_key(
        (
            (
                row["transaction_date"].year,
                row["region"],
                row["family"],
                row["distributor_id"],
            ),
            row["net_revenue"],
        )
        for row in read_deduplicated_sales(data_dir)
        if row["distributor_id"]
    )
    for key, amount in (+revenue).items():
        markets[key[:3]][key] = Fraction(amount)
    expected = {}
    for distributor_revenues in markets.values():
        total = sum(distributor_revenues.values())
        shares = targets = {
            key: 100 * amount / total for key, amount in distributor_revenues.items()
        }
        if len(distributor_revenues) * cap < 100:
            targets = dict.fromkeys(
                distributor_revenues, Fraction(100, len(distributor_revenues))
            )
        else:
            while excess := sum(
                target - cap for target in targets.values() if target > cap
            ):
                uncapped_total = sum(
                    target for target in targets.values() if target < cap
                )
                targets = {
                    key: cap if share >= cap else share * (1 + excess / uncapped_total)
                    for key, share in targets.items()
                }
        expected |= {
            key: (shares[key], target, target * total / 100)
            for key, target in targets.items()
        }
    rows = queries.rebalance_distributor_shares(spark, data_dir, cap).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row[5:] == pytest.approx(tuple(map(float, expected[row[:4]])), rel=1e-12)


def sigma_clip_sales(sales, deviations):
    peer_groups = defaultdict(dict)
    for row in sales:
        if row["discount_pct"] is not None:
            peer_groups[row["distributor_tier"], row["family"]][
                row["transaction_id"]
            ] = Fraction(row["discount_pct"])
    outliers = {}
    for remaining in peer_groups.values():
        for iteration in range(1, len(remaining) + 1):
            mean = sum(remaining.values()) / len(remaining)
            squared_threshold = (
                deviations**2
                * sum((value - mean) ** 2 for value in remaining.values())
                / len(remaining)
            )
            outlier_ids = [
                txn_id
                for txn_id, value in remaining.items()
                if (value - mean) ** 2 > squared_threshold
            ]
            outliers |= {
                txn_id: (iteration, "high" if remaining.pop(txn_id) > mean else "low")
                for txn_id in outlier_ids
            }
            if not outlier_ids:
                break
    return sorted((txn_id, *details) for txn_id, details in outliers.items())


@pytest.mark.parametrize("deviations", [3, 2])
def test_outliers(spark, data_dir, deviations):
    outliers_df = find_discount_outliers(
        Star.from_parquet(spark, data_dir).ledger, deviations
    )
    actual = sorted(
        outliers_df.select("transaction_id", "found_in_round", "side").collect()
    )
    assert actual == sigma_clip_sales(read_deduplicated_sales(data_dir), deviations)


@pytest.mark.parametrize(("usual_sales", "flagged"), [(9, []), (10, ["odd"])])
def test_discount_at_exactly_three_sigma_is_not_flagged(spark, usual_sales, flagged):
    sales = [sale(i, discount_pct="0.1") for i in range(usual_sales)] + [
        sale("odd", discount_pct="0.3")
    ] * 2
    assert [
        row.transaction_id
        for row in find_discount_outliers(
            create_dataframe(spark, schemas.LEDGER, sales)
        ).collect()
    ] == flagged
