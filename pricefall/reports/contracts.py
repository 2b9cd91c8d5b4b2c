"""Supply contract reports: renewals and compliance with discount terms and volume commitments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from pricefall import policy
from pricefall.functions.exact import as_ratio, ratio
from pricefall.functions.labels import format_month_year
from pricefall.functions.measures import REVENUE_SHARE
from pricefall.functions.ratings import contract_state
from pricefall.operators.contracts import (
    resolve_contract_overlaps,
    get_latest_contracts,
)
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.periods import (
    get_ledger_period,
    filter_sales_by_year,
    split_by_year,
)
from pricefall.operators.tallies import aggregate_measures, with_total
from pricefall.sources.scratch import materialize

# The year is part of the join key, so each row is compared with at most one year of days or contract periods.
_CONTRACT_JOIN_CONDITION = """
    buyer_id = distributor_id AND year(transaction_date) = year
    AND transaction_date >= first_day AND transaction_date <= last_day
"""


def contract_renewals(
    contracts: DataFrame, as_of: date, horizon_days: int = policy.RENEWAL_HORIZON_DAYS
) -> DataFrame:
    """Derive each contract's state on ``as_of`` from its end date, alongside the stored status, which may be stale."""
    days_left = datediff("end_date", lit(as_of))
    return contracts.select(
        "contract_id",
        "distributor_id",
        expr("status AS stored_status"),
        "end_date",
        format_month_year("end_date").alias("renewal_month"),
        days_left.alias("days_left"),
        contract_state(days_left, horizon_days).alias("state"),
    )


def renewal_exposure(ledger: DataFrame, contracts: DataFrame, year: int) -> DataFrame:
    """Aggregate a year's distributor revenue by contract renewal month. Sales are deduplicated.

    Each distributor is assigned the contract in effect at year end. Distributors whose contracts have expired by
    then, and those with no contract yet, are grouped into one row each with a null ``renewal_month``.
    """
    revenue = aggregate_measures(
        _get_indirect_sales(filter_sales_by_year(ledger, year), "net_revenue"),
        "buyer_id AS distributor_id",
    )
    year_end = date(year, 12, 31)
    renewals = contract_renewals(
        get_latest_contracts(contracts.where(col("start_date") <= year_end)), year_end
    )
    renewal_month_sql = (
        "if(state = 'Expired', NULL, trunc(end_date, 'month')) AS renewal_month"
    )
    monthly_exposure = (
        revenue.join(renewals, "distributor_id", "left")
        .groupBy(
            expr("coalesce(state, 'No contract') AS state"), expr(renewal_month_sql)
        )
        .agg(expr("count(*) AS distributors"), expr("sum(net_revenue) AS net_revenue"))
    )
    return (
        with_total(materialize(monthly_exposure))
        .withColumn("share_pct", (100 * REVENUE_SHARE).value())
        .drop("total")
    )


def contract_discount_leakage(ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the discount given in excess of the contract in effect on each sale's date. Sales are deduplicated.

    A distributor's sales outside any contract form a row with a null ``contract_id``. Sales are aggregated by day
    and discount before the join, which limits skew: even the largest buyer has one row per day and discount.
    """
    sales = _get_indirect_sales(ledger, "discount_pct", "gross_revenue", "net_revenue")
    daily_sales = aggregate_measures(
        sales, "buyer_id", "transaction_date", "discount_pct"
    )
    contract_periods = split_by_year(
        resolve_contract_overlaps(contracts), get_ledger_period(ledger)
    )
    exceeds_contract = "discount_pct > contracted_discount"
    return (
        daily_sales.join(contract_periods, expr(_CONTRACT_JOIN_CONDITION), "left")
        .groupBy("buyer_id", "contract_id")
        .agg(
            expr("sum(txn_count) AS txn_count"),
            expr("sum(net_revenue) AS net_revenue"),
            expr(f"sum(if({exceeds_contract}, txn_count, 0)) AS over_contract"),
            expr(
                f"coalesce(sum(gross_revenue * (discount_pct - contracted_discount)) FILTER (WHERE {exceeds_contract}), 0)"
            ).alias("leakage"),
        )
        .withColumnRenamed("buyer_id", "distributor_id")
    )


def commitment_attainment(ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compare the lenses purchased in each year of a contract with its volume commitment. Sales are deduplicated.

    The annual commitment is prorated to the days that both the contract and the ledger cover.
    """
    daily_sales = aggregate_measures(
        _get_indirect_sales(ledger, "total_lenses"), "buyer_id", "transaction_date"
    )
    contract_volumes = (
        split_by_year(contracts, get_ledger_period(ledger))
        .join(daily_sales, expr(_CONTRACT_JOIN_CONDITION), "left")
        .groupBy(
            "contract_id",
            "distributor_id",
            "annual_volume_commitment",
            "first_day",
            "last_day",
        )
        .agg(expr("coalesce(sum(total_lenses), 0) AS lenses"))
        .selectExpr(
            "*",
            "year(first_day) AS year",
            "datediff(last_day, first_day) + 1 AS covered_days",
        )
    )
    prorated_target = (
        ratio("decimal(covered_days)", "dayofyear(make_date(year, 12, 31))")
        * "annual_volume_commitment"
    )
    return contract_volumes.select(
        "contract_id",
        "year",
        "distributor_id",
        "covered_days",
        "lenses",
        prorated_target.value().alias("target_lenses"),
        (100 * as_ratio("lenses") / prorated_target).value().alias("attainment_pct"),
        (as_ratio("lenses") >= prorated_target).alias("met"),
    )


def _get_indirect_sales(ledger: DataFrame, *columns: str) -> DataFrame:
    indirect_sales = ledger.where("distributor_id IS NOT NULL")
    return deduplicate_sales(
        indirect_sales, "distributor_id AS buyer_id", "transaction_date", *columns
    )
