"""Iterative scaling of a distributor-by-item matrix: the Geary-Khamis index and proportional fitting.

There are many distributors but few items (products or families), so only the item factors are carried between
iterations. The matrix is partitioned by distributor and cached, with at most one row per distributor and item.
Each iteration computes distributor factors within partitions and shuffles one partial sum per item and task.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricefall.operators.contracts import get_latest_contracts
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.tallies import grand_total, aggregate_measures
from pricefall.sources.scratch import cached, materialize

_DISTRIBUTOR_WINDOW = "OVER (PARTITION BY distributor_id)"


def compute_mix_adjusted_price_index(
    ledger: DataFrame, tolerance: float = 1e-9, max_iterations: int = 100
) -> DataFrame:
    """Compute each distributor's mix-adjusted price index using the Geary-Khamis method (portfolio = 100).

    A product's reference price is its mean price deflated by each distributor's price level. A distributor's
    level is its actual spend divided by the cost of the same volume at reference prices. Starting from level 1,
    the two are updated alternately until no level changes by more than ``tolerance``.
    """
    valid_sales = ledger.where(
        "distributor_id IS NOT NULL AND total_lenses > 0 AND net_revenue > 0"
    )
    sales = deduplicate_sales(
        valid_sales, "distributor_id", "product_id", "total_lenses", "net_revenue"
    )
    sales_totals = materialize(
        aggregate_measures(
            sales, "distributor_id", "product_id", only=["total_lenses", "net_revenue"]
        )
    )

    def update_prices(matrix: DataFrame, prices: DataFrame) -> DataFrame:
        def price_level_sql(price_column: str) -> str:
            return f"sum(revenue) {_DISTRIBUTOR_WINDOW} / sum(total_lenses * {price_column}) {_DISTRIBUTOR_WINDOW}"

        price_levels = matrix.join(prices, "product_id").selectExpr(
            "*",
            f"{price_level_sql('next_price')} AS level",
            f"coalesce({price_level_sql('price')}, 1) AS former_level",
        )
        return price_levels.groupBy("product_id").agg(
            expr("first(next_price) AS price"),
            expr("sum(revenue / level) / sum(total_lenses) AS next_price"),
            expr("max(abs(level - former_level)) AS residual"),
        )

    matrix = sales_totals.selectExpr(
        "distributor_id", "product_id", "total_lenses", "double(net_revenue) AS revenue"
    )
    initial_prices = matrix.groupBy("product_id").agg(
        expr("double(NULL) AS price"),
        expr("sum(revenue) / sum(total_lenses) AS next_price"),
    )
    prices = _iterate_until_converged(
        matrix, initial_prices, update_prices, tolerance, max_iterations
    )
    return (
        sales_totals.join(prices, "product_id")
        .groupBy("distributor_id")
        .agg(
            expr("count(*) AS products"),
            expr("sum(net_revenue) AS net_revenue"),
            expr("100 * sum(net_revenue) / sum(total_lenses * price) AS price_index"),
        )
    )


def allocate_commitments(
    ledger: DataFrame,
    contracts: DataFrame,
    as_of: date,
    tolerance: float = 1e-9,
    max_iterations: int = 30,
) -> DataFrame:
    """Allocate the annual volume of each contract ending after ``as_of`` across product families.

    Iterative proportional fitting keeps each distributor's allocation close to its purchase history and summing
    to its commitment, while preserving the overall historical family mix to within a relative ``tolerance``.
    """
    commitments = (
        get_latest_contracts(contracts)
        .where(expr("annual_volume_commitment > 0") & (col("end_date") > as_of))
        .selectExpr("distributor_id", "double(annual_volume_commitment) AS commitment")
    )
    valid_sales = ledger.where(
        "distributor_id IS NOT NULL AND family IS NOT NULL AND total_lenses > 0"
    )
    volumes = materialize(
        aggregate_measures(
            deduplicate_sales(valid_sales, "distributor_id", "family", "total_lenses"),
            "distributor_id",
            "family",
        )
        .join(commitments, "distributor_id")
        .selectExpr(
            "distributor_id", "family", "total_lenses AS past_lenses", "commitment"
        )
        .selectExpr(
            "*", f"commitment / count(*) {_DISTRIBUTOR_WINDOW} AS commitment_part"
        )
    )

    def planned_lenses_sql(factor_column: str) -> str:
        return f"commitment * past_lenses * {factor_column} / sum(past_lenses * {factor_column}) {_DISTRIBUTOR_WINDOW} AS planned_lenses"

    def update_factors(matrix: DataFrame, factors: DataFrame) -> DataFrame:
        return (
            matrix.join(factors, "family")
            .selectExpr("*", planned_lenses_sql("next_factor"))
            .groupBy("family", "target", expr("next_factor AS factor"))
            .agg(expr("sum(planned_lenses) / target AS fill"))
            .selectExpr(
                "family",
                "target",
                "factor",
                "factor / fill AS next_factor",
                "abs(fill - 1) AS residual",
            )
        )

    family_totals = volumes.groupBy("family").agg(
        expr("sum(past_lenses) AS past"), expr("sum(commitment_part) AS due")
    )
    initial_factors = family_totals.withColumn(
        "total", grand_total(family_totals, "past", "due")
    ).selectExpr(
        "family",
        "total.due / total.past AS next_factor",
        "past * next_factor AS target",
    )
    factors = _iterate_until_converged(
        volumes.drop("commitment_part"),
        initial_factors,
        update_factors,
        tolerance,
        max_iterations,
    )
    return volumes.join(factors, "family").selectExpr(
        "distributor_id", "family", "past_lenses", planned_lenses_sql("factor")
    )


def _iterate_until_converged(
    matrix: DataFrame,
    initial_factors: DataFrame,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Update the item factors until every ``residual`` is within ``tolerance`` or ``max_iterations`` is reached."""
    factors = materialize(initial_factors)
    with cached(
        matrix.repartition("distributor_id").sortWithinPartitions("distributor_id")
    ) as partitioned_matrix:
        for _ in range(max_iterations):
            factors = materialize(update_fn(partitioned_matrix, factors))
            if factors.where(col("residual") > tolerance).isEmpty():
                break
    return factors
