"""Export the ten standard analyses and six summary reports, and compute control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField

from pricefall import policy
from pricefall.operators.campaigns import CAMPAIGN_KEYS
from pricefall.operators.digest import LedgerDigest
from pricefall.reports import (
    channel,
    concentration,
    discounts,
    pricing,
    promotions,
    trends,
)
from pricefall.session import run_concurrently
from pricefall.sources.csv_tables import read_csv, write_csv
from pricefall.sources.parquet import save
from pricefall.sources.schemas import COMPETITORS, PRODUCTS, PROMOTIONS, STAR_TABLES
from pricefall.sources.star import Star

# Dimensions that the six summary reports require in addition to the ledger.
REPORT_DIMENSIONS = (PRODUCTS, PROMOTIONS, COMPETITORS)

# The primary metric of each summary report.
_KEY_METRIC_COLUMNS = {
    "quarterly_kpi_summary": "rebate_pct_rev",
    "monthly_trend": "asp",
    "product_family_analysis": "competitor_avg",
    "distributor_scorecard": "revenue_share",
    "pricing_recommendations": "gap_pct",
    "promotion_roi": "net_roi",
}


@dataclass(frozen=True)
class Analysis:
    """A report over the star schema and its ledger digest, with the column to sum for its control total."""

    run: Callable[[LedgerDigest, Star], DataFrame]
    control_column: str = "net_revenue"


STANDARD_ANALYSES = {
    "quarterly_kpis": Analysis(
        lambda _, star: trends.quarterly_kpis(star.ledger), "total_net_revenue"
    ),
    "family_pricing_matrix": Analysis(
        lambda digest, star: pricing.family_pricing_matrix(
            digest.by_product, star.products, star.competitors
        )
    ),
    "monthly_price_realization": Analysis(
        lambda digest, _: trends.monthly_price_realization(digest.by_day)
    ),
    "distributor_contract_scorecard": Analysis(
        lambda digest, star: channel.distributor_contract_scorecard(
            digest.by_distributor, star.distributors, star.contracts
        )
    ),
    "promotion_roi": Analysis(
        lambda digest, star: promotions.promotion_roi(digest.by_day, star.promotions),
        "total_net_revenue",
    ),
    "discount_distribution": Analysis(
        lambda _, star: discounts.discount_distribution(star.ledger)
    ),
    "family_qoq_growth": Analysis(
        lambda digest, _: trends.family_qoq_growth(digest.by_day), "curr_revenue"
    ),
    "concentration_hhi": Analysis(
        lambda digest, _: concentration.concentration_hhi(digest.by_distributor),
        "hhi_index",
    ),
    "family_deep_dive": Analysis(
        lambda digest, _: trends.family_deep_dive(digest.by_day, policy.FLAGSHIP_FAMILY)
    ),
    "pricing_recommendations": Analysis(
        lambda digest, star: pricing.pricing_recommendations(
            digest.by_product, star.products, star.competitors
        ),
        "est_revenue_from_2pct_increase",
    ),
}


def save_analyses(
    star: Star, output_dir: str, names: Iterable[str] = STANDARD_ANALYSES
) -> DataFrame:
    """Run standard analyses concurrently and save each under its name. Eight of the ten share one ledger scan.

    Returns the ``row_count`` and ``control_total`` of each saved ``analysis``.
    """
    names = list(names)
    unknown = sorted(set(names) - set(STANDARD_ANALYSES))
    if unknown:
        raise ValueError(
            f"Unknown analysis {', '.join(unknown)}. Choose from {', '.join(STANDARD_ANALYSES)}."
        )
    digest = (
        LedgerDigest.of(star.ledger)
        if len(names) > 1
        else LedgerDigest.unsummarized(star.ledger)
    )

    def run_analysis(name: str) -> DataFrame:
        analysis = STANDARD_ANALYSES[name]
        return save(analysis.run(digest, star), f"{output_dir}/{name}").selectExpr(
            f"'{name}' AS analysis",
            "count(*) AS row_count",
            f"double(sum({analysis.control_column})) AS control_total",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(star.spark, *(partial(run_analysis, name) for name in names)),
    )


def build_summary_reports(digest: LedgerDigest, star: Star) -> dict[str, DataFrame]:
    """Build the six summary reports, keyed by output file name."""
    return {
        "quarterly_kpi_summary": trends.quarterly_summary(digest.by_day),
        "monthly_trend": trends.monthly_trend(digest.by_day),
        "product_family_analysis": pricing.family_summary(
            digest.by_product, star.competitors
        ),
        "distributor_scorecard": channel.distributor_scorecard(digest.by_distributor),
        "pricing_recommendations": pricing.price_opportunities(
            digest.by_product, star.products, star.competitors
        ),
        "promotion_roi": promotions.promotion_summary(digest.by_day, star.promotions),
    }


def export_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``<name>.csv`` for each report, preserving row order, and return the reports read back from CSV."""
    spark = next(iter(reports.values())).sparkSession

    def export_report(name: str) -> DataFrame:
        write_csv(reports[name], f"{output_dir}/{name}.csv")
        return read_csv(spark, f"{output_dir}/{name}.csv", reports[name].schema)

    return dict(
        zip(
            reports,
            run_concurrently(
                spark, *(partial(export_report, name) for name in reports)
            ),
        )
    )


def union_key_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summary reports, selecting their grouping keys, net revenue and key metric (as ``value``)."""
    keys = (
        "year",
        "quarter",
        "month",
        *pricing.BOOKED_PRODUCT_COLUMNS,
        *channel.BOOKED_DISTRIBUTOR_COLUMNS,
        *CAMPAIGN_KEYS,
    )
    metric_dfs = (
        df.selectExpr(
            f"'{name}' AS report",
            *(key for key in keys if key in df.columns),
            "double(net_revenue) AS net_revenue",
            f"double({_KEY_METRIC_COLUMNS[name]}) AS value",
        )
        for name, df in reports.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return combined.select("report", *keys, "net_revenue", "value")


def compute_control_totals(star: Star) -> DataFrame:
    """Compute control totals for every column in the star schema, to reconcile a copy with its source."""
    table_totals = (
        star.read(table)
        .selectExpr(
            "array({}) AS totals".format(
                ", ".join(map(_control_total_sql, table.schema))
            )
        )
        .selectExpr(f"'{table.name}' AS table_name", "inline(totals)")
        for table in STAR_TABLES
    )
    return reduce(DataFrame.union, table_totals)


def _control_total_sql(field: StructField) -> str:
    is_string = isinstance(field.dataType, StringType)
    is_numeric = isinstance(field.dataType, NumericType)
    count_sql = f"count_if({field.name} != '')" if is_string else f"count({field.name})"
    length_sql = f"coalesce(sum(length({field.name})), 0)" if is_string else "NULL"
    sum_sql = f"coalesce(sum({field.name}), 0)" if is_numeric else "NULL"
    return (
        f"struct('{field.name}' AS column_name, count(*) AS row_count, {count_sql} AS filled_count,"
        f" bigint({length_sql}) AS text_chars, double({sum_sql}) AS value_sum)"
    )
