"""Test sketches, sampling and confidence intervals against exact results."""

from collections import Counter, defaultdict
from math import sqrt

import pytest

from pricefall import Star, catalog
from pricefall.reports import audits, queries, sketches
from pricefall.sources import schemas
from tests.support.compare import run_sql
from tests.support.tables import create_dataframe, sale, read_deduplicated_sales


@pytest.fixture(params=["large_dir", "awkward_dir"])
def ledger_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query, name, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(catalog.get_reference_sql(query, name), data_dir).to_pylist()
    ]


def get_paid_by_promotion(data_dir):
    sales_by_promo = defaultdict(list)
    for row in read_deduplicated_sales(data_dir):
        if row["rebate_amount"] > 0 and row["rebate_promo_id"]:
            sales_by_promo[row["rebate_promo_id"]].append(row)
    return sales_by_promo


def test_reach_from_stored_sketches_is_within_five_percent(spark, ledger_dir, tmp_path):
    queries.approx_distributor_reach(spark, ledger_dir, str(tmp_path))
    reach_df = sketches.distributor_reach(
        spark.read.parquet(f"{tmp_path}/monthly_reach")
    )
    estimates = {(row.family, row.period): row for row in reach_df.collect()}
    expected = run_exact_query(
        queries.approx_distributor_reach, "exact_distributor_reach", ledger_dir
    )
    assert len(estimates) == len(expected)
    for family, period, row_count, distributor_count in expected:
        assert estimates[family, period].txn_count == row_count
        assert estimates[family, period].distributors == pytest.approx(
            distributor_count, rel=0.05, abs=2
        )


def test_finds_all_frequent_pairs_and_excludes_rare_pairs(spark, ledger_dir):
    pairs = run_exact_query(
        queries.frequent_distributor_products, "distributor_product_counts", ledger_dir
    )
    exact_counts = {(buyer, product): row_count for buyer, product, row_count in pairs}
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row
        for row in queries.frequent_distributor_products(spark, ledger_dir).collect()
    }
    assert (
        {pair for pair, row_count in exact_counts.items() if 1000 * row_count >= total}
        <= set(estimates)
        != set()
    )
    for pair, row in estimates.items():
        assert row.total_rows == total
        assert exact_counts[pair] >= total / 2000
        assert row.est_rows == pytest.approx(exact_counts[pair], abs=total / 2000)


def test_audit_sample_has_expected_size_and_weights(spark, data_dir):
    samples = defaultdict(list)
    for row in queries.rebate_audit_sample(spark, data_dir).collect():
        samples[row.promo_id].append(row)
    sales_by_promo = get_paid_by_promotion(data_dir)
    assert samples.keys() == sales_by_promo.keys()
    for promo_id, sample in samples.items():
        rebates = {
            row["transaction_id"]: row["rebate_amount"]
            for row in sales_by_promo[promo_id]
        }
        assert sorted(row.draw_no for row in sample) == list(
            range(1, min(len(rebates), 25) + 1)
        )
        assert len({row.transaction_id for row in sample}) == len(sample)
        assert all(rebates[row.transaction_id] == row.rebate_amount for row in sample)
        assert {row.population for row in sample} == {len(rebates)}
        assert sum(row.weight for row in sample) == pytest.approx(len(rebates))


def test_audit_sample_is_deterministic_per_seed(spark, sample_dir):
    ledger_df = Star.from_parquet(spark, sample_dir).ledger
    baseline, repartitioned, reseeded = (
        sorted(audits.rebate_audit_sample(df, seed=seed).collect())
        for df, seed in [
            (ledger_df, 1),
            (ledger_df.union(ledger_df).repartition(5), 1),
            (ledger_df, 2),
        ]
    )
    assert baseline == repartitioned != reseeded


def test_audit_sample_is_unbiased_by_row_order_or_duplicates(spark):
    sales = [
        sale(number, rebate_promo_id=f"M{number // 4}", rebate_amount=5)
        for number in range(4000)
    ]
    sample_df = audits.rebate_audit_sample(
        create_dataframe(spark, schemas.LEDGER, sales + sales[::4] * 3), size=1
    )
    position_counts = Counter(
        int(row.transaction_id) % 4 for row in sample_df.collect()
    )
    assert [position_counts[position] for position in range(4)] == pytest.approx(
        [250] * 4, abs=50
    )


def test_roi_confidence_intervals_reflect_standard_error(spark, data_dir):
    sales_by_promo = get_paid_by_promotion(data_dir)
    intervals = queries.promotion_roi_intervals(spark, data_dir).collect()
    assert {row.promo_id: row.redemptions for row in intervals} == {
        key: len(sales) for key, sales in sales_by_promo.items()
    }
    for promo_id, redemptions, roi, low, high in intervals:
        amounts = [
            (float(row["net_revenue"]), float(row["rebate_amount"]))
            for row in sales_by_promo[promo_id]
        ]
        cost = sum(rebate for _, rebate in amounts)
        assert roi == pytest.approx(sum(revenue for revenue, _ in amounts) / cost)
        std_error = (
            sqrt(sum((revenue - roi * rebate) ** 2 for revenue, rebate in amounts))
            / cost
        )
        if redemptions == 1:
            assert (low, high) == (None, None)
        elif redemptions < 100:
            assert low <= roi - 1.959 * std_error <= roi + 1.959 * std_error <= high
        else:
            assert (low, high) == pytest.approx(
                (roi - 1.96 * std_error, roi + 1.96 * std_error), abs=std_error / 20
            )
