"""Ledger audits: control totals, referential integrity, amount and rebate validation, and document numbering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit, xxhash64

from pricefall.functions.calendar import MONTH, POSTED_DATE, YEAR
from pricefall.functions.exact import ratio
from pricefall.functions.labels import document_id, quarter_label
from pricefall.functions.measures import ASP, MEAN_MARGIN, REBATED_SHARE
from pricefall.operators.attribution import with_winning_promotion
from pricefall.operators.dedupe import top_n_per_key, deduplicate_sales
from pricefall.operators.ordered import with_global_row_number
from pricefall.operators.tallies import aggregate_measures
from pricefall.reports.promotions import get_paid_rebates
from pricefall.sources.schemas import DIMENSIONS
from pricefall.sources.star import Star

# Rounding tolerance for amounts: one cent, plus the maximum rounding error of a four-decimal price per lens.
_AMOUNT_TOLERANCE_SQL = "0.01 + 0.00005 * abs(total_lenses)"

# Maps each stored column to its expected value, derived from the sale's other columns, and a tolerance.
AMOUNT_CHECKS = {
    "total_lenses": ("bigint(quantity_boxes) * lenses_per_box", "0"),
    "net_price_per_lens": (
        "list_price_per_lens * (1 - discount_pct)",
        "0.0001 * (1 + abs(list_price_per_lens))",
    ),
    "gross_revenue": ("total_lenses * list_price_per_lens", _AMOUNT_TOLERANCE_SQL),
    "net_revenue": ("total_lenses * net_price_per_lens", _AMOUNT_TOLERANCE_SQL),
    "total_cogs": ("total_lenses * cogs_per_lens", _AMOUNT_TOLERANCE_SQL),
    "gross_margin": ("net_revenue - total_cogs", "0.01"),
}


def dataset_profile(star: Star) -> DataFrame:
    """Return one row of control totals: table row counts, revenue, price, margin and rebates."""
    counts = {
        table.name.removeprefix("dim_"): star.read(table).selectExpr("count(*)")
        for table in DIMENSIONS
    }
    counts["families"] = star.products.selectExpr("count(DISTINCT family)")
    count_columns = (
        "products",
        "families",
        "distributors",
        "promotions",
        "contracts",
        "competitors",
    )
    return aggregate_measures(star.ledger).select(
        expr("txn_count AS transactions"),
        *(counts[name].scalar().alias(name) for name in count_columns),
        "net_revenue",
        ASP.value().alias("asp"),
        MEAN_MARGIN.value().alias("avg_margin"),
        expr("rebate_amount AS rebate_payout"),
        expr("rebated_count AS rebated_sales"),
        REBATED_SHARE.value().alias("rebated_share"),
    )


def audit_ledger_amounts(ledger: DataFrame) -> DataFrame:
    """Return stored quantities, prices and amounts that differ from their expected values beyond rounding tolerance.

    The checks run during the scan; only failures are shuffled, to deduplicate findings for duplicate sales.
    """
    failure_conditions = {
        name: f"abs({name} - ({expected})) > {tolerance}"
        for name, (expected, tolerance) in AMOUNT_CHECKS.items()
    }
    stack_args = ", ".join(
        f"'{name}', double({name}), double({expected}), {failure_conditions[name]}"
        for name, (expected, _) in AMOUNT_CHECKS.items()
    )
    return (
        ledger.where(" OR ".join(failure_conditions.values()))
        .selectExpr(
            "transaction_id",
            f"stack({len(failure_conditions)}, {stack_args}) AS (checked_column, stored_value, expected_value, failed)",
        )
        .where("failed")
        .drop("failed")
        .distinct()
    )


def audit_rebates(ledger: DataFrame, promotions: DataFrame) -> DataFrame:
    """Validate each sale that has a rebate or promotion ID against its highest-ranked eligible promotion."""
    raw_claims = ledger.where("rebate_amount != 0 OR rebate_promo_id IS NOT NULL")
    claims = deduplicate_sales(
        raw_claims, "transaction_date", "family", "rebate_promo_id", "rebate_amount"
    )
    promotion_lookup = promotions.selectExpr(
        "promo_id AS listed_id", "eligible_families", "start_date", "end_date"
    )
    is_eligible = "array_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date"
    finding_sql = f"""
        CASE
            WHEN rebate_promo_id IS NULL THEN 'no_promotion'
            WHEN listed_id IS NULL THEN 'unknown_promotion'
            WHEN ({is_eligible}) IS NOT TRUE THEN 'not_eligible'
            WHEN rebate_promo_id != promo_id THEN 'outranked'
            WHEN rebate_amount != reward_amount THEN 'wrong_amount'
            ELSE 'ok'
        END
    """
    return (
        with_winning_promotion(claims, promotions)
        .join(promotion_lookup, expr("rebate_promo_id = listed_id"), "left")
        .selectExpr(
            "transaction_id",
            "rebate_promo_id",
            "promo_id AS expected_promo_id",
            f"{finding_sql} AS finding",
            "rebate_amount",
            "rebate_amount - coalesce(reward_amount, 0) AS overpaid",
        )
    )


def rebate_audit_sample(ledger: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a simple random sample of each promotion's paid rebates, with weights to extrapolate to the population.

    Sampling uses a seeded hash of the transaction ID, so it is deterministic across row orders and task retries.
    """
    paid_rebates = get_paid_rebates(ledger)
    sample_order = [xxhash64(lit(seed), "transaction_id"), "transaction_id"]
    population_sizes = paid_rebates.groupBy("promo_id").agg(
        expr("count(*) AS population")
    )
    return (
        top_n_per_key(paid_rebates, ["promo_id"], sample_order, size, "draw_no")
        .join(population_sizes, "promo_id")
        .selectExpr(
            "promo_id", "draw_no", "transaction_id", "rebate_amount", "population"
        )
        .withColumn("weight", ratio("population", f"least(population, {size})").value())
    )


def number_transactions(ledger: DataFrame) -> DataFrame:
    """Assign gap-free document numbers to all sales, ordered by transaction date and then ID."""
    sales = deduplicate_sales(ledger, "transaction_date")
    return with_global_row_number(
        sales, ["transaction_date", "transaction_id"], "sequence_no"
    ).select(
        "transaction_id",
        "sequence_no",
        document_id("sequence_no").alias("document_id"),
        expr("string(transaction_date) AS date_text"),
        quarter_label("quarter(transaction_date)").alias("quarter_label"),
    )


def month_end_completeness(
    ledger: DataFrame, cutoff_days: Sequence[int] = (0, 7, 30)
) -> DataFrame:
    """Compute the share of monthly revenue booked within each of ``cutoff_days`` of month end. Sales are deduplicated.

    This shows how long to wait before a month's price figures are reliable, and what to accrue until then.
    """
    posting_delay_sql = (
        f"datediff({POSTED_DATE}, last_day(transaction_date)) AS days_after"
    )
    sales_by_delay = aggregate_measures(
        deduplicate_sales(ledger, YEAR, MONTH, posting_delay_sql, "net_revenue"),
        "year",
        "month",
        "days_after",
    )
    monthly_totals = sales_by_delay.groupBy("year", "month").agg(
        expr("sum(net_revenue) AS net_revenue"),
        *(
            expr(f"sum(if(days_after <= {days}, net_revenue, 0)) AS by_day_{days}")
            for days in cutoff_days
        ),
        expr("greatest(max(days_after), 0) AS days_to_last_booking"),
    )
    booked_shares = (
        (100 * ratio(f"by_day_{days}", "net_revenue"))
        .value()
        .alias(f"booked_by_day_{days}_pct")
        for days in cutoff_days
    )
    return monthly_totals.select(
        "year", "month", "net_revenue", *booked_shares, "days_to_last_booking"
    )


def audit_star_integrity(star: Star) -> DataFrame:
    """Count the key and referential integrity violations that would silently drop or duplicate sales in a report."""
    ledger = star.ledger
    products = star.products
    distributors = star.distributors
    promotions = star.promotions
    contracts = star.contracts
    promotion_keys = promotions.selectExpr("promo_id AS rebate_promo_id")
    checks = {
        "repeated_transaction": _count_rows_by_key(ledger, "transaction_id").selectExpr(
            "checked", "checked - 1 AS failed"
        ),
        "unknown_product": _check_foreign_key(ledger, products, "product_id"),
        "unknown_distributor": _check_foreign_key(
            ledger, distributors, "distributor_id"
        ),
        "unknown_promotion": _check_foreign_key(
            ledger, promotion_keys, "rebate_promo_id", optional=True
        ),
        "orphan_contract": _check_foreign_key(
            contracts, distributors, "distributor_id"
        ),
        "overlapping_contract": _check_contract_overlaps(contracts),
        "reversed_promotion": promotions.selectExpr(
            "1L AS checked", "bigint(end_date < start_date) AS failed"
        ),
        "unknown_family": _check_promotion_families(promotions, products),
    }
    totals = (
        counts.selectExpr(
            f"'{name}' AS check_name",
            "coalesce(sum(checked), 0) AS rows_checked",
            "coalesce(sum(failed), 0) AS rows_failed",
        )
        for name, counts in checks.items()
    )
    return reduce(DataFrame.union, totals)


def _count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(expr("count(*) AS checked"))


def _check_foreign_key(
    df: DataFrame, dimension: DataFrame, key: str, optional: bool = False
) -> DataFrame:
    """Count rows whose key is missing from the dimension. Null keys pass only if ``optional`` is set."""
    is_valid = f"listed OR {key} IS NULL" if optional else "listed"
    key_counts = _count_rows_by_key(df, key).join(
        dimension.selectExpr(key, "true AS listed"), key, "left"
    )
    return key_counts.selectExpr("checked", f"if({is_valid}, 0, checked) AS failed")


def _check_contract_overlaps(contracts: DataFrame) -> DataFrame:
    """Count contracts that overlap another for the same distributor, in a single pass ordered by start date."""
    contracts_by_start = contracts.groupBy(
        "distributor_id", "start_date", expr("start_date <= end_date AS has_days")
    ).agg(expr("count(*) AS checked"), expr("max(end_date) AS end_date"))
    start_date_window = Window.partitionBy("distributor_id", "has_days").orderBy(
        "start_date"
    )
    contracts_with_bounds = contracts_by_start.withColumns(
        {
            "earlier_end": F.max("end_date").over(
                start_date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_start": lead("start_date").over(start_date_window),
        }
    )
    has_overlap = "has_days AND (checked > 1 OR earlier_end >= start_date OR next_start <= end_date)"
    return contracts_with_bounds.selectExpr(
        "checked", f"if({has_overlap}, checked, 0) AS failed"
    )


def _check_promotion_families(promotions: DataFrame, products: DataFrame) -> DataFrame:
    families = products.selectExpr("family", "true AS listed").distinct()
    return (
        promotions.selectExpr("promo_id", "explode_outer(eligible_families) AS family")
        .join(families, "family", "left")
        .groupBy("promo_id")
        .agg(
            expr("1L AS checked"),
            expr("bigint(any(family IS NOT NULL AND listed IS NULL)) AS failed"),
        )
    )
