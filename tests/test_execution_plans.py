"""Tests for the physical plan properties that determine whether a job scales to a large ledger."""

import re

import pytest

from pricefall import Star, catalog
from pricefall.operators.orders import get_latest_orders, price_orders, validate_orders
from pricefall.operators.periods import filter_sales_by_year
from pricefall.plans.contract_upkeep import build_contract_history
from pricefall.plans.ledger_upkeep import restate_attributes
from pricefall.plans.order_intake import validate_revisions
from pricefall.plans.queries import compact_ledger
from pricefall.reports.contracts import contract_discount_leakage
from pricefall.session import configured
from pricefall.sources import schemas
from pricefall.sources.parquet import read_table
from tests.support.compare import assert_matches_sql

QUERIES = catalog.queries()

# Simulate large inputs: disable automatic broadcast joins and lower the AQE thresholds so hot keys count as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def steps(df):
    """Execute ``df`` and return its final plan nodes as strings, including subqueries. Reused nodes appear once."""
    df._jdf.queryExecution().toRdd().count()
    nodes_by_id = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes_by_id[node.id()] = node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        for child_nodes in (node.children(), node.subqueries()):
            stack += [child_nodes.apply(index) for index in range(child_nodes.size())]
    return [node.simpleString(1000) for node in nodes_by_id.values()]


def get_ledger_scans(df):
    return [
        node
        for node in steps(df)
        if node.startswith("FileScan") and "net_revenue" in node
    ]


@pytest.fixture(autouse=True)
def whole_descriptions(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "concentration_hhi",
        "discount_distribution",
        "distributor_contract_scorecard",
        "distributor_feed",
        "distributor_risk",
        "distributor_scorecard",
        "product_feed",
        "promotion_feed",
        "trend_feed",
    ],
)
def test_shares_and_totals_use_single_ledger_scan(spark, sample_dir, name):
    assert len(get_ledger_scans(QUERIES[name](spark, sample_dir))) == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    (scan,) = get_ledger_scans(QUERIES["distributor_growth"](spark, sample_dir))
    columns_read = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns_read == ["transaction_date", "distributor_id", "net_revenue"]
    (scan,) = get_ledger_scans(QUERIES["family_deep_dive"](spark, sample_dir))
    assert "EqualTo(family," in scan


def test_year_filter_prunes_compacted_ledger_partitions(spark, sample_dir, tmp_path):
    compact_ledger(spark, sample_dir, str(tmp_path))
    (scan,) = get_ledger_scans(
        filter_sales_by_year(Star.from_parquet(spark, str(tmp_path)).ledger, 2024)
    )
    assert re.search(r"PartitionFilters: \[[^]]*sale_year#\d+ >= 2024", scan)


def test_pricing_does_not_shuffle_orders_when_dimensions_are_small(spark, sample_dir):
    star = Star.from_parquet(spark, sample_dir)
    orders_df = read_table(spark, sample_dir, schemas.ORDER_LINES)
    priced_df = price_orders(
        validate_orders(orders_df, star.products, star.distributors), star.promotions
    )
    assert all(
        "offer_family" in node
        for node in steps(priced_df)
        if node.startswith("Exchange")
    )


def test_old_revisions_are_dropped_before_shuffle(spark, sample_dir):
    plan = steps(get_latest_orders(read_table(spark, sample_dir, schemas.ORDER_LINES)))
    assert any(
        node.startswith("WindowGroupLimit") and node.endswith("Partial")
        for node in plan
    )


def test_distributor_join_splits_skewed_partitions_without_broadcast(spark, large_dir):
    star = Star.from_parquet(spark, large_dir)
    orders_df = read_table(spark, large_dir, schemas.ORDER_LINES)
    with configured(spark, LARGE_DATA_CONF):
        for result_df in (
            validate_orders(
                get_latest_orders(orders_df), star.products, star.distributors
            ),
            contract_discount_leakage(star.ledger, star.contracts),
            restate_attributes(star.ledger, star.products, star.distributors),
            QUERIES["expected_discount_model"](spark, large_dir),
        ):
            plan = steps(result_df)
            assert any(
                "skew=true" in node and "distributor_id" in node for node in plan
            )
            assert not [
                keys
                for keys in get_shuffle_keys(plan)
                if keys <= {"distributor_tier", "calendar_month"}
            ]


def get_shuffle_keys(plan):
    return [
        set(re.findall(r"(\w+)#", node))
        for node in plan
        if node.startswith("Exchange hashpartitioning")
    ]


def get_file_scans(plan):
    return [node for node in plan if node.startswith("FileScan")]


def test_validation_scans_orders_once_and_shuffles_twice_by_transaction_id(
    spark, sample_dir
):
    star = Star.from_parquet(spark, sample_dir)
    orders_df = read_table(spark, sample_dir, schemas.ORDER_LINES)
    with configured(spark, LARGE_DATA_CONF):
        plan = steps(validate_revisions(orders_df, star.products, star.distributors))
    assert sum("revision" in scan for scan in get_file_scans(plan)) == 1
    assert sum("transaction_id" in keys for keys in get_shuffle_keys(plan)) == 2


def test_sales_are_aggregated_before_contract_join(spark, sample_dir):
    with configured(spark, LARGE_DATA_CONF):
        plan = steps(QUERIES["contract_discount_leakage"](spark, sample_dir))
    assert {"buyer_id", "transaction_date", "discount_pct"} in get_shuffle_keys(plan)


def test_contract_history_plan_has_two_scans(spark, sample_dir):
    tables = (
        read_table(spark, sample_dir, table)
        for table in (schemas.CONTRACTS, schemas.CONTRACT_UPDATES)
    )
    assert (
        build_contract_history(*tables)
        ._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .size()
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "key_findings",
        "written_insights",
        "written_recommendations",
        "optimize_prices_and_rewards",
    ],
)
def test_composite_reports_read_materialized_results_instead_of_ledger(
    spark, awkward_dir, name
):
    assert not [
        scan
        for scan in get_file_scans(steps(QUERIES[name](spark, awkward_dir)))
        if "fact_transactions" in scan
    ]


@pytest.mark.parametrize(
    "name", ["refresh_monthly_summary", "month_end_completeness", "distributor_feed"]
)
def test_results_do_not_depend_on_time_zone_or_sql_mode(spark, awkward_dir, name):
    with configured(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), QUERIES[name], awkward_dir
        )
