"""Build, write and read one year's dashboard as a nested JSON document.

The distributor list is unbounded, so the document is paginated and written as JSON Lines, one page per
line. Page 0 holds the first ``page_size`` elements of every section, which covers all of a small dataset.
Later pages share the same schema and hold the remaining elements. Each page includes the ``page_count``
and the total section ``lengths``, so readers can validate completeness.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from pricefall.dashboard import feeds
from pricefall.dashboard.findings import HEADLINES, written_insights
from pricefall.operators.dedupe import first_per_key, desc_with_tiebreakers
from pricefall.operators.digest import LedgerDigest
from pricefall.operators.joins import null_safe_join
from pricefall.operators.ordered import with_global_row_number
from pricefall.operators.periods import filter_sales_by_year
from pricefall.operators.tallies import aggregate_measures
from pricefall.reports.channel import BOOKED_DISTRIBUTOR_COLUMNS, distributor_risk
from pricefall.reports.pricing import top_price_actions
from pricefall.session import run_concurrently
from pricefall.sources.schemas import INT, LONG, TEXT, columns
from pricefall.sources.scratch import materialize
from pricefall.sources.star import Star

NUMBER = DoubleType()

# Element schema for each section, in document order.
SECTION_SCHEMAS = {
    "quarterly": columns(period=INT, label=TEXT, revenue=LONG, rebate=LONG, asp=NUMBER),
    "monthly": columns(period=INT, label=TEXT, revenue=LONG, rebate=LONG, asp=NUMBER),
    "products": columns(
        label=TEXT,
        lens_type=TEXT,
        replacement=TEXT,
        family_list_price=NUMBER,
        net_price=NUMBER,
        discount_pct=NUMBER,
        margin_pct=NUMBER,
        competitor_price=NUMBER,
        revenue=LONG,
        position_code=TEXT,
    ),
    "promos": columns(
        promo_name=TEXT,
        promo_type=TEXT,
        reward=LONG,
        redemptions=LONG,
        spend=LONG,
        revenue=LONG,
        recorded_pct=NUMBER,
        redemption_pct=NUMBER,
        roi=NUMBER,
        status=TEXT,
    ),
    "distributors": columns(
        distributor_name=TEXT,
        distributor_tier=TEXT,
        share_pct=NUMBER,
        price_index=LONG,
        index_band=TEXT,
        discount_pct=NUMBER,
        margin_pct=NUMBER,
        growth_label=TEXT,
        contract_state=TEXT,
        renewal_month=TEXT,
        risk=TEXT,
        severity=TEXT,
    ),
    "insights": columns(
        kind=TEXT,
        subject=TEXT,
        value=NUMBER,
        evidence=NUMBER,
        headline=TEXT,
        detail=TEXT,
    ),
    "recommendations": columns(
        product_name=TEXT,
        family=TEXT,
        lens_type=TEXT,
        replacement=TEXT,
        avg_net=NUMBER,
        avg_margin=NUMBER,
        competitor_avg=NUMBER,
        est_2pct_increase=NUMBER,
        gap_label=TEXT,
        action=TEXT,
    ),
}


def build_sections(sales: LedgerDigest, star: Star, year: int) -> dict[str, DataFrame]:
    """Build one DataFrame per section, with a ``position`` column. Growth requires the prior year in ``sales``.

    Sections run concurrently as small query plans. In a single plan, Spark would replan them all after each shuffle.
    """
    year_sales = sales.in_year(year)
    promo_order = desc_with_tiebreakers("rank_by", "promo_name", "promo_type")
    insight_order = [_insight_sort_key()]
    distributors, trend, products, promos, insights, actions = run_concurrently(
        star.spark,
        lambda: _build_distributor_section(sales.by_distributor, star, year),
        lambda: materialize(
            _add_position(feeds.trend_feed(year_sales.by_day), ["period"], "section")
        ),
        lambda: materialize(
            feeds.product_feed(year_sales.by_product, star.products, star.competitors)
        ),
        lambda: materialize(
            _add_position(
                feeds.promotion_feed(year_sales.by_day, star.promotions), promo_order
            )
        ),
        lambda: materialize(
            _add_position(
                written_insights(year_sales, star.promotions, star.competitors),
                insight_order,
            )
        ),
        lambda: materialize(
            top_price_actions(year_sales.by_product, star.products, star.competitors)
        ),
    )
    sections = {
        "quarterly": trend.where("section = 'quarterly'"),
        "monthly": trend.where("section = 'monthly'"),
        "products": products,
        "promos": promos,
        "distributors": distributors,
        "insights": insights,
        "recommendations": actions,
    }
    return {
        name: sections[name].to(columns(*schema, position=LONG))
        for name, schema in SECTION_SCHEMAS.items()
    }


def write_document(
    sections: Mapping[str, DataFrame], year: int, path: str, page_size: int = 10_000
) -> None:
    """Overwrite the document at ``path``, writing missing values as explicit nulls and empty sections as ``[]``."""
    paged_sections = [
        df.selectExpr(
            f"(position - 1) div {page_size} AS page",
            "position",
            f"struct(* EXCEPT (position)) AS {name}",
        )
        for name, df in sections.items()
    ]
    first_page = paged_sections[0].sparkSession.range(0, 1, 1, 1).toDF("page")
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        paged_sections,
        first_page,
    )
    section_arrays = (
        expr(
            f"sort_array(collect_list(if({name} IS NULL, NULL, struct(position, {name})))).{name} AS {name}"
        )
        for name in sections
    )
    lengths = (
        combined.select(*(count(name).alias(name) for name in sections))
        .first()
        .asDict()
    )
    header_exprs = (
        f"{year} AS year",
        "page",
        f"{max(-(-max(lengths.values()) // page_size), 1)} AS page_count",
        f"{page_size} AS page_size",
        "struct({}) AS lengths".format(
            ", ".join(f"{length} AS {name}" for name, length in lengths.items())
        ),
    )
    document = (
        combined.groupBy("page")
        .agg(*section_arrays)
        .selectExpr(*header_exprs, *sections)
    )
    document.sortWithinPartitions("page").write.json(
        path, mode="overwrite", ignoreNullFields=False
    )


def read_sections(
    spark: SparkSession, path: str, schemas: Mapping[str, StructType] = SECTION_SCHEMAS
) -> dict[str, DataFrame]:
    """Read a document into one DataFrame per section, with a 1-based ``position`` column.

    Raises ``ValueError`` if the page or element counts do not match the page headers.
    """
    header_schema = columns(
        year=INT, page=LONG, page_count=LONG, page_size=INT, lengths=MapType(TEXT, LONG)
    )
    page_schema = columns(
        *header_schema, **{name: ArrayType(schema) for name, schema in schemas.items()}
    )
    pages = spark.read.schema(page_schema).json(path, mode="FAILFAST")
    count_checks = pages.selectExpr(
        "count(page) = max(page_count) AS pages",
        *(f"sum(size({name})) = max(lengths.{name}) AS {name}" for name in schemas),
    )
    if failed_checks := [
        name
        for name, is_complete in count_checks.first().asDict().items()
        if not is_complete
    ]:
        raise ValueError(
            f"The document at {path} does not have the stated number of {', '.join(failed_checks)}."
        )
    return {
        name: pages.selectExpr(
            "page * page_size AS skipped", f"posexplode({name}) AS (place, element)"
        ).selectExpr("element.*", "skipped + place + 1 AS position")
        for name in schemas
    }


def write_insights(insights: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one JSON object of ``insights`` per year, then read them back as rows."""
    sortable_insight = struct(
        _insight_sort_key().alias("place"),
        struct(*SECTION_SCHEMAS["insights"].names).alias("insight"),
    )
    yearly_insights = insights.groupBy("year").agg(
        sort_array(collect_list(sortable_insight))["insight"].alias("insights")
    )
    yearly_insights.sortWithinPartitions("year").write.json(
        path, mode="overwrite", ignoreNullFields=False
    )
    reloaded = insights.sparkSession.read.schema(yearly_insights.schema).json(
        path, mode="FAILFAST"
    )
    return reloaded.selectExpr("year", "inline(insights)")


def _insight_sort_key() -> Column:
    return array_position(lit(list(HEADLINES)), col("kind"))


def _add_position(
    df: DataFrame, order_by: list[Column | str], partition_by: str = "year"
) -> DataFrame:
    """Add a ``position`` row number. Intended for small sections bounded by the number of periods or promotions."""
    return df.withColumn(
        "position",
        row_number().over(Window.partitionBy(partition_by).orderBy(order_by)),
    )


def _build_distributor_section(sales: DataFrame, star: Star, year: int) -> DataFrame:
    """Build the distributor table. If accounts share a name, use the contract and risk of the largest by revenue."""
    top_accounts = first_per_key(
        aggregate_measures(
            filter_sales_by_year(sales, year),
            *BOOKED_DISTRIBUTOR_COLUMNS,
            "distributor_id",
            only=["net_revenue"],
        ),
        BOOKED_DISTRIBUTOR_COLUMNS,
        desc_with_tiebreakers("net_revenue", "distributor_id"),
    )
    risks = distributor_risk(sales, star.distributors, star.contracts, year).selectExpr(
        "distributor_id", "contract_state", "renewal_month", "risk", "severity"
    )
    distributors = feeds.distributor_feed(
        filter_sales_by_year(sales, year - 1, year)
    ).where(f"year = {year}")
    with_risk = null_safe_join(
        distributors,
        top_accounts.join(risks, "distributor_id"),
        BOOKED_DISTRIBUTOR_COLUMNS,
        "left",
    )
    return with_global_row_number(
        with_risk,
        desc_with_tiebreakers("rank_by", *BOOKED_DISTRIBUTOR_COLUMNS),
        "position",
    )
