"""Distributor reports: revenue share, price level, growth and risk.

Distributor cardinality grows with the ledger, and the data is skewed: one distributor may account for a third of it.
Sales are therefore aggregated before any join, and no report moves all distributors into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit, when

from pricefall import policy
from pricefall.functions.calendar import QUARTER, YEAR
from pricefall.functions.exact import money_sum, percent, percent_change, ratio
from pricefall.functions.measures import (
    ASP,
    MEAN_DISCOUNT,
    MEAN_MARGIN,
    MEAN_NET_PRICE,
    PORTFOLIO_ASP,
    REVENUE_SHARE,
)
from pricefall.functions.ratings import lookup_rule
from pricefall.operators.contracts import get_latest_contracts
from pricefall.operators.dedupe import desc_with_tiebreakers, deduplicate_sales
from pricefall.operators.joins import null_safe_join
from pricefall.operators.ordered import SlicedWindow
from pricefall.operators.periods import filter_sales_by_year
from pricefall.operators.tallies import (
    grand_total,
    aggregate_measures,
    with_prior_period,
    with_total,
)
from pricefall.reports.contracts import contract_renewals

BOOKED_DISTRIBUTOR_COLUMNS = ("distributor_name", "distributor_tier")
SCORECARD_MEASURES = (
    "total_lenses",
    "net_revenue",
    "discount_sum",
    "discount_count",
    "margin_sum",
    "margin_count",
)

RISK_SEVERITY = {
    "Concentration": "amber",
    "Declining": "red",
    "Renewal": "amber",
    "Stable": "green",
}


def distributor_scorecard(ledger: DataFrame) -> DataFrame:
    """Compute share, discount, margin and volume-weighted price index (portfolio = 100) per distributor as booked."""
    return (
        with_total(
            aggregate_measures(
                ledger,
                *BOOKED_DISTRIBUTOR_COLUMNS,
                only=["txn_count", *SCORECARD_MEASURES],
            )
        )
        .select(
            *BOOKED_DISTRIBUTOR_COLUMNS,
            "net_revenue",
            expr("total_lenses AS volume"),
            MEAN_DISCOUNT.value().alias("avg_discount"),
            MEAN_MARGIN.value().alias("avg_margin"),
            "txn_count",
            (100 * REVENUE_SHARE).value().alias("revenue_share"),
            ASP.value().alias("asp"),
            percent(ASP / PORTFOLIO_ASP, 0).alias("price_index"),
        )
        .orderBy(desc_with_tiebreakers("net_revenue", *BOOKED_DISTRIBUTOR_COLUMNS))
    )


def distributor_contract_scorecard(
    ledger: DataFrame,
    distributors: DataFrame,
    contracts: DataFrame,
    weighted: bool = False,
) -> DataFrame:
    """Return sales metrics and latest contract terms for accounts in ``distributors``, for renewal negotiations.

    ``net_price_index`` compares the account's unweighted mean price with the portfolio's weighted mean, so it
    is far above 100 where small packs of expensive lenses are common. With ``weighted``, both prices are
    volume-weighted and the portfolio equals 100.
    """
    account_columns = ("distributor_name", "tier", "region")
    contract_columns = ("status", "end_date", "contracted_discount")
    measures = ("txn_count", "net_price_sum", "net_price_count", *SCORECARD_MEASURES)
    account_totals = (
        aggregate_measures(
            ledger.where("distributor_id IS NOT NULL"), "distributor_id", only=measures
        )
        .join(distributors, "distributor_id")
        .join(get_latest_contracts(contracts), "distributor_id", "left")
    )
    return (
        with_total(
            aggregate_measures(account_totals, *account_columns, *contract_columns)
        )
        .select(
            *account_columns,
            "txn_count",
            expr("round(net_revenue) AS net_revenue"),
            percent(REVENUE_SHARE).alias("revenue_share_pct"),
            percent(MEAN_DISCOUNT).alias("avg_discount_pct"),
            MEAN_NET_PRICE.rounded(4).alias("avg_net_price"),
            percent((ASP if weighted else MEAN_NET_PRICE) / PORTFOLIO_ASP, 0).alias(
                "net_price_index"
            ),
            percent(MEAN_MARGIN).alias("avg_margin_pct"),
            expr("status AS contract_status"),
            expr("end_date AS contract_end_date"),
            percent("contracted_discount").alias("contracted_discount_pct"),
        )
        .orderBy(
            desc("net_revenue"),
            *desc_with_tiebreakers("total_lenses", *account_columns),
        )
    )


def distributor_growth(ledger: DataFrame) -> DataFrame:
    """Compute each distributor's revenue growth over the immediately preceding year."""
    yearly_totals = aggregate_measures(
        ledger.where("distributor_id IS NOT NULL"), "distributor_id", YEAR
    )
    return with_prior_period(
        yearly_totals, ["distributor_id"], "year", "net_revenue"
    ).select(
        "distributor_id",
        "year",
        "net_revenue",
        expr("prior_net_revenue AS prior_revenue"),
        percent_change("net_revenue", "prior_net_revenue").value().alias("growth_pct"),
    )


def distributor_retention(ledger: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in distributor revenue into lost, shrinking, growing and won accounts.

    Sales are deduplicated. ``retention_pct`` is current revenue from last year's buyers as a percentage of last year's.
    """
    sales = deduplicate_sales(
        ledger.where("distributor_id IS NOT NULL"),
        "distributor_id",
        YEAR,
        "net_revenue",
    )
    # Emit each yearly total as the next year's opening value too, so churned accounts still have a row in that year.
    stack_sql = "stack(2, year, net_revenue, NULL, year + 1, NULL, net_revenue) AS (year, closing, opening)"
    account_revenue = (
        aggregate_measures(sales, "distributor_id", "year")
        .selectExpr("distributor_id", stack_sql)
        .groupBy("distributor_id", "year")
        .agg(expr("max(opening) AS opening"), expr("max(closing) AS closing"))
    )
    yearly_totals = account_revenue.groupBy("year").agg(
        expr("sum(opening) AS prior_revenue"),
        expr("count_if(closing IS NULL) AS lost_accounts"),
        expr("sum(if(closing IS NULL, -opening, 0)) AS lost_revenue"),
        expr("sum(least(closing - opening, 0)) AS shrinkage"),
        expr("sum(greatest(closing - opening, 0)) AS growth"),
        expr("count_if(opening IS NULL) AS won_accounts"),
        expr("sum(if(opening IS NULL, closing, 0)) AS won_revenue"),
        expr("sum(closing) AS net_revenue"),
    )
    retention_pct = 100 * ratio("net_revenue - won_revenue", "prior_revenue")
    return yearly_totals.dropna(subset=["prior_revenue", "net_revenue"]).withColumn(
        "retention_pct", retention_pct.value()
    )


def growth_rebate(
    ledger: DataFrame,
    threshold: Decimal = Decimal("1.10"),
    rate: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Compute the cost of paying ``rate`` on distributor revenue above ``threshold`` times its prior quarter's."""
    quarterly_totals = aggregate_measures(
        ledger.where("distributor_id IS NOT NULL"), "distributor_id", YEAR, QUARTER
    )
    return with_prior_period(
        quarterly_totals, ["distributor_id"], "year * 4 + quarter", "net_revenue"
    ).selectExpr(
        "distributor_id",
        "year",
        "quarter",
        "net_revenue",
        "prior_net_revenue AS prior_revenue",
        f"greatest(net_revenue - {threshold}BD * prior_net_revenue, 0) AS excess_revenue",
        f"{rate}BD * excess_revenue AS rebate",
    )


def distributor_risk(
    ledger: DataFrame,
    distributors: DataFrame,
    contracts: DataFrame,
    year: int,
    max_share_pct: int = policy.MAX_DISTRIBUTOR_SHARE,
) -> DataFrame:
    """Classify each account in ``distributors`` at the end of ``year``: Concentration, Declining, Renewal or Stable."""
    is_current_year = f"year(transaction_date) = {year}"
    revenue = (
        filter_sales_by_year(ledger, year - 1, year)
        .groupBy("distributor_id")
        .agg(
            expr(money_sum(f"if({is_current_year}, net_revenue, NULL)")).alias(
                "revenue"
            ),
            expr(money_sum(f"if({is_current_year}, NULL, net_revenue)")).alias(
                "prior_revenue"
            ),
        )
    )
    renewals = contract_renewals(get_latest_contracts(contracts), date(year, 12, 31))
    share_pct = 100 * ratio("coalesce(revenue, 0)", "total.revenue")
    growth_pct = percent_change("coalesce(revenue, 0)", "prior_revenue")
    risk = (
        when(share_pct >= max_share_pct, "Concentration")
        .when(growth_pct < 0, "Declining")
        .when(expr("state IN ('Pending', 'Expired')"), "Renewal")
        .otherwise("Stable")
    )
    return (
        null_safe_join(
            distributors.join(renewals, "distributor_id", "left"),
            revenue,
            ["distributor_id"],
            "left",
        )
        .withColumn("total", grand_total(revenue, "revenue", "prior_revenue"))
        .select(
            "distributor_id",
            "distributor_name",
            expr("revenue AS net_revenue"),
            "prior_revenue",
            share_pct.value().alias("share_pct"),
            growth_pct.value().alias("growth_pct"),
            expr("state AS contract_state"),
            "renewal_month",
            risk.alias("risk"),
        )
        .withColumn("severity", lookup_rule(RISK_SEVERITY, "risk"))
    )


def distributor_pareto(ledger: DataFrame) -> DataFrame:
    """Rank distributors with positive revenue in each year and add cumulative shares. Sales are deduplicated."""
    sales = deduplicate_sales(
        ledger.where("distributor_id IS NOT NULL"),
        YEAR,
        "distributor_id",
        "net_revenue",
    )
    distributor_totals = aggregate_measures(
        sales, "year", "distributor_id", only=["net_revenue"]
    ).where("net_revenue > 0")
    ranking_window = SlicedWindow.over(
        distributor_totals, ["year"], ["-net_revenue", "distributor_id"]
    )
    ranked = ranking_window.with_running_sums(
        position="1", revenue_so_far="net_revenue"
    ).rows()
    yearly_totals = (
        ranking_window.rows()
        .groupBy("year")
        .agg(expr("sum(net_revenue) AS year_revenue"))
    )
    return ranked.join(broadcast(yearly_totals), "year").select(
        "year",
        "distributor_id",
        "position",
        "net_revenue",
        (100 * ratio("net_revenue", "year_revenue")).value().alias("share_pct"),
        (100 * ratio("revenue_so_far", "year_revenue"))
        .value()
        .alias("cumulative_share_pct"),
    )


def distributor_name_match(ledger: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Aggregate sales by search term and distributor where the booked name contains the term as a literal substring."""
    matches_any_term = reduce(
        or_, (col("distributor_name").contains(term) for term in terms), lit(False)
    )
    return (
        aggregate_measures(
            ledger.where(matches_any_term), "distributor_id", "distributor_name"
        )
        .withColumn("term", explode(lit(sorted(set(terms))).cast("array<string>")))
        .where("contains(distributor_name, term)")
        .groupBy("term", "distributor_id")
        .agg(
            expr("sum(txn_count) AS txn_count"),
            expr(
                "sum(if(startswith(distributor_name, term), txn_count, 0)) AS prefix_count"
            ),
            expr("count(*) AS spellings"),
            expr("sum(net_revenue) AS net_revenue"),
        )
    )
