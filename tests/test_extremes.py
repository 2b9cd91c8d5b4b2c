"""Tests for edge-case totals: zero, negative, exactly on a threshold, or at the scale of trillions of sales."""

import pytest
from pyspark.sql.functions import col

from pricefall import Star
from pricefall.dashboard import feeds, findings, tiles
from pricefall.functions.measures import AGGREGATIONS
from pricefall.operators.digest import LedgerDigest
from pricefall.reports import channel, concentration, pricing, trends
from pricefall.sources import schemas
from tests.support.compare import assert_same_table
from tests.support.tables import create_dataframe, sale


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ([10, 10, 10, 10], (2500, "MODERATELY CONCENTRATED", 25)),
        ([10, -10], (None, "COMPETITIVE", None)),
        ([-30, -10], (6250, "HIGHLY CONCENTRATED", 75)),
    ],
)
def test_concentration(spark, revenues, expected):
    sales = [
        sale(number, distributor_name=str(number), net_revenue=amount)
        for number, amount in enumerate(revenues)
    ]
    ledger_df = create_dataframe(spark, schemas.LEDGER, sales)
    assert concentration.concentration_hhi(ledger_df).first() == expected
    assert concentration.concentration_summary(ledger_df).first() == expected


# Reports whose exact arithmetic multiplies sums together, restricted to their scale-invariant columns.
RATIOS = {
    "scorecard": lambda sales, _: channel.distributor_scorecard(sales.by_distributor)[
        "revenue_share", "price_index"
    ],
    "contract scorecard": lambda sales, star: channel.distributor_contract_scorecard(
        sales.by_distributor, star.distributors, star.contracts
    )["revenue_share_pct", "net_price_index", "avg_net_price"],
    "concentration": lambda sales, _: concentration.concentration_summary(
        sales.by_distributor
    ),
    "channel tiles": lambda sales, star: tiles.channel_kpis(
        sales.by_distributor, star.contracts
    ),
    "price actions": lambda sales, star: pricing.compute_product_positions(
        sales.by_product, star.products, star.competitors
    )["gap_pct", "action"],
    "price change": lambda sales, _: trends.price_change_impact(sales.by_day, keys=())[
        "year", "asp_change_pct"
    ],
    "campaigns": lambda sales, star: feeds.promotion_feed(
        sales.by_day, star.promotions
    )["roi", "status", "rank_by"],
    "findings": lambda sales, star: findings.key_findings(
        sales, star.promotions, star.competitors
    ),
}


@pytest.fixture(scope="module")
def digest(spark, sample_dir):
    return LedgerDigest.of(Star.from_parquet(spark, sample_dir).ledger)


@pytest.mark.parametrize("name", RATIOS)
def test_ratios_are_unchanged_when_scaled_to_four_trillion_sales(
    spark, sample_dir, digest, name
):
    scaled_measures = {measure: col(measure) * 200_000_000 for measure in AGGREGATIONS}
    aggregate_dfs = (digest.by_day, digest.by_product, digest.by_distributor)
    scaled_digest = LedgerDigest(
        *(df.withColumns(scaled_measures) for df in aggregate_dfs)
    )
    star = Star.from_parquet(spark, sample_dir)
    assert_same_table(
        RATIOS[name](scaled_digest, star).toArrow(),
        RATIOS[name](digest, star).toArrow(),
    )
