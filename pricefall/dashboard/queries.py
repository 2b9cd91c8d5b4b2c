"""Dashboard queries over a data directory, with decimal columns cast to double."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from pricefall import policy
from pricefall.dashboard import cards, document, feeds, findings, tiles
from pricefall.dashboard.compact import build_compact_sections
from pricefall.functions.exact import cast_decimals_to_double
from pricefall.operators.digest import LedgerDigest
from pricefall.operators.periods import filter_sales_by_year
from pricefall.sources.scratch import new_scratch_path
from pricefall.sources.star import Star

# Maps each section to the (label column, value column) shown in the document outline.
_OUTLINE_COLUMNS = {
    "quarterly": ("label", "revenue"),
    "monthly": ("label", "asp"),
    "products": ("label", "revenue"),
    "promos": ("promo_name", "spend"),
    "distributors": ("distributor_name", "share_pct"),
}


def trend_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's quarterly and monthly series for the revenue, rebate and price charts."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(feeds.trend_feed(star.ledger))


def product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten product groups for the pricing matrix."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        feeds.product_feed(star.ledger, star.products, star.competitors)
    )


def daily_lens_comparison(
    spark: SparkSession, data_dir: str, replacement: str = "Daily"
) -> DataFrame:
    """Compare the net price of daily lenses with the average competitor price."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        feeds.compare_lens_prices(star.ledger, star.competitors, replacement)
    )


def promotion_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's campaigns with spend, revenue, redemption rate, ROI and traffic-light status."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        feeds.promotion_feed(star.ledger, star.promotions).drop("rank_by")
    )


def distributor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's distributors with share, price index, discount, margin and growth."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(feeds.distributor_feed(star.ledger).drop("rank_by"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs per year: Q4 revenue, price and rebates, plus annual totals."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(tiles.overview_kpis(star.ledger))


def promotion_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign KPIs per year: spend, promoted revenue, redemption rate and blended ROI."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(tiles.promotion_kpis(star.ledger, star.promotions))


def channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's channel tiles: concentration, the largest buyer and pending renewals."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(tiles.channel_kpis(star.ledger, star.contracts))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top price increase, weakest campaign, top buyer, lowest redemption and widest price gap."""
    star = Star.from_parquet(spark, data_dir)
    return findings.key_findings(
        LedgerDigest.of(star.ledger), star.promotions, star.competitors
    )


def written_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each year's key findings as JSON, each with a headline and a sentence citing a supporting metric."""
    star = Star.from_parquet(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark, 'dashboard')}/insights.json"
    insights_df = findings.written_insights(
        LedgerDigest.of(star.ledger), star.promotions, star.competitors
    )
    return document.write_insights(insights_df, path)


def written_recommendations(
    spark: SparkSession, data_dir: str, year: int = policy.REPORTING_YEAR
) -> DataFrame:
    """Return price, campaign and channel recommendation cards with title, action, impact, rationale and evidence."""
    star = Star.from_parquet(spark, data_dir)
    cards_df = cards.build_recommendation_cards(
        LedgerDigest.of(filter_sales_by_year(star.ledger, year - 1, year)), star, year
    )
    return cards_df.withColumn("evidence", array_join("evidence", "; "))


def publish_dashboard_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = policy.REPORTING_YEAR,
) -> DataFrame:
    """Write one year's dashboard as JSON, read it back and return an outline of its tables and charts."""
    star = Star.from_parquet(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark, 'dashboard')}/dashboard.json"
    sales_digest = LedgerDigest.of(filter_sales_by_year(star.ledger, year - 1, year))
    document.write_document(
        document.build_sections(sales_digest, star, year), year, path
    )
    sections = document.read_sections(spark, path)
    outline_dfs = (
        sections[name].selectExpr(
            f"'{name}' AS section",
            "int(position) AS position",
            f"{label_col} AS label",
            f"double({value_col}) AS value",
        )
        for name, (label_col, value_col) in _OUTLINE_COLUMNS.items()
    )
    return reduce(DataFrame.union, outline_dfs)


def publish_compact_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = policy.REPORTING_YEAR,
) -> DataFrame:
    """Write one year's browser dashboard with short keys and recommendation cards, and return its elements."""
    star = Star.from_parquet(spark, data_dir)
    path = (
        f"{output_dir or new_scratch_path(spark, 'dashboard')}/compact_dashboard.json"
    )
    sales_digest = LedgerDigest.of(filter_sales_by_year(star.ledger, year - 1, year))
    sections = build_compact_sections(sales_digest, star, year)
    document.write_document(sections, year, path)
    schemas = {name: df.drop("position").schema for name, df in sections.items()}
    element_expr = "to_json(struct(* EXCEPT (position)), map('ignoreNullFields', 'false')) AS element"
    published_sections = document.read_sections(spark, path, schemas)
    element_dfs = (
        df.selectExpr(f"'{name}' AS section", "position", element_expr)
        for name, df in published_sections.items()
    )
    return reduce(DataFrame.union, element_dfs)
