"""The five key findings for each year, with their supporting metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from pricefall.functions.calendar import YEAR
from pricefall.functions.exact import Ratio, as_ratio, percent_change, ratio
from pricefall.functions.measures import MEAN_NET_PRICE, REVENUE_ROI, REVENUE_SHARE
from pricefall.functions.ratings import HHI_POINTS
from pricefall.operators.benchmarks import SEGMENT_KEYS, competitor_gap, with_benchmark
from pricefall.operators.campaigns import REDEMPTION_RATE, aggregate_promotions_by_year
from pricefall.operators.dedupe import first_per_key, desc_with_tiebreakers
from pricefall.operators.digest import LedgerDigest
from pricefall.operators.tallies import aggregate_measures, with_total
from pricefall.reports.concentration import (
    SQUARED_SHARES,
    aggregate_market_concentration,
)
from pricefall.reports.trends import ASP_CHANGE, aggregate_before_and_after

# Percentage price increase used to estimate the revenue uplift for the widest_gap finding.
GAP_INCREASE_PCT = 5

# Headline template per finding kind, in display order. Each is formatted with the subject and value.
HEADLINES = {
    "price_rise": "%s leads on price change into the second half: %+.1f%%",
    "lowest_roi": "%s returns least: %.1fx its rebates",
    "top_share": "%s is the largest buyer, with %.1f%% of revenue",
    "lowest_redemption": "%s is redeemed least: on %.1f%% of the sales it wins",
    "widest_gap": "%s has the widest gap to the competitors: %.1f%%",
}

# Detail templates, formatted with the absolute evidence value. Negative evidence uses the negative variant, if any.
_DETAIL_TEMPLATES = {
    "price_rise": "The family sold %.1f%% more lenses from July to December than from January to June.",
    "lowest_roi": "The sales that it paid for brought $%,.0f more revenue than their rebates cost.",
    "top_share": "The Herfindahl-Hirschman index of all buyers is %,.0f points, where a single buyer gives 10,000.",
    "lowest_redemption": "Over all promotions, a rebate was paid on %.1f%% of the sales that they won.",
    "widest_gap": f"If its volume held, a {GAP_INCREASE_PCT}%% price increase would add $%,.0f of revenue a year.",
}
_NEGATIVE_DETAIL_TEMPLATES = {
    "price_rise": "The family's volume fell by %.1f%% from the first half of the year to the second.",
    "lowest_roi": "The sales that it paid for brought $%,.0f less revenue than their rebates cost.",
    "widest_gap": f"Its returns exceeded its sales, so a {GAP_INCREASE_PCT}%% price increase would lose $%,.0f a year.",
}


def key_findings(
    sales: LedgerDigest, promotions: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Return the top-ranked ``subject`` and its unrounded ``value`` per year and ``kind`` in :data:`HEADLINES`.

    Null subjects and undefined values are excluded. Ties are broken by subject in ascending order.
    """
    return _select_top_findings(sales, promotions, competitors).drop("evidence")


def written_insights(
    sales: LedgerDigest, promotions: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Return the key findings with a supporting ``evidence`` metric and rendered ``headline`` and ``detail`` text."""
    concentration = aggregate_market_concentration(
        _aggregate_distributor_revenue(sales), ["year"], "distributor_name"
    )
    yearly_hhi = concentration.select(
        "year", (HHI_POINTS * SQUARED_SHARES.value()).alias("hhi")
    )
    findings = _select_top_findings(sales, promotions, competitors).join(
        yearly_hhi, "year"
    )
    kind, evidence = col("kind"), col("evidence")

    def render_template(templates: dict[str, str], *args: Column | str) -> Column:
        return coalesce(
            *(
                when(kind == name, format_string(fmt, *args))
                for name, fmt in templates.items()
            )
        )

    negative_detail = when(
        evidence < 0, render_template(_NEGATIVE_DETAIL_TEMPLATES, F.abs(evidence))
    )
    return (
        findings.withColumn(
            "evidence", when(kind == "top_share", col("hhi")).otherwise(evidence)
        )
        .withColumn("headline", render_template(HEADLINES, "subject", "value"))
        .withColumn(
            "detail",
            coalesce(
                negative_detail, render_template(_DETAIL_TEMPLATES, F.abs(evidence))
            ),
        )
        .drop("hhi")
    )


def _aggregate_distributor_revenue(sales: LedgerDigest) -> DataFrame:
    return aggregate_measures(
        sales.by_distributor, YEAR, "distributor_name", only=["net_revenue"]
    )


def _select_top_findings(
    sales: LedgerDigest, promotions: DataFrame, competitors: DataFrame
) -> DataFrame:
    # Both windows have small partitions, bounded by the number of promotions and products.
    year_window = Window.partitionBy("year")
    product_window = Window.partitionBy("year", "product_name")
    campaigns = aggregate_promotions_by_year(sales.by_day, promotions).withColumns(
        {
            "all_won": F.sum("won").over(year_window),
            "all_rebated": F.sum("won_and_rebated").over(year_window),
        }
    )
    products = with_benchmark(
        aggregate_measures(sales.by_product, YEAR, "product_name", *SEGMENT_KEYS),
        competitors,
    )
    products = products.withColumn(
        "name_revenue", F.sum("net_revenue").over(product_window)
    )
    volume_change = percent_change("volume_after", "volume_before")
    revenue_uplift = as_ratio("name_revenue") * GAP_INCREASE_PCT / 100
    # Shares within a year have the same denominator, so the many distributors can be ranked without division.
    signed_cents = expr("bigint(net_revenue * 100) * int(signum(total.net_revenue))")
    share_sort_key = when(REVENUE_SHARE.value().isNotNull(), array(signed_cents))
    candidates = [
        _build_candidates(
            aggregate_before_and_after(sales.by_day),
            "family",
            _highest("price_rise", ASP_CHANGE, volume_change),
        ),
        _build_candidates(
            campaigns,
            "promo_id",
            _lowest("lowest_roi", REVENUE_ROI, as_ratio("net_revenue - rebate_amount")),
            _lowest(
                "lowest_redemption",
                100 * REDEMPTION_RATE,
                100 * ratio("all_rebated", "all_won"),
            ),
        ),
        _build_candidates(
            with_total(_aggregate_distributor_revenue(sales), per_year=True),
            "distributor_name",
            _build_candidate_struct(
                "top_share", 100 * REVENUE_SHARE, share_sort_key, as_ratio("NULL")
            ),
        ),
        _build_candidates(
            products,
            "product_name",
            _highest("widest_gap", competitor_gap(MEAN_NET_PRICE), revenue_uplift),
        ),
    ]
    top_findings = first_per_key(
        reduce(DataFrame.union, candidates),
        ["year", "kind"],
        desc_with_tiebreakers("score", "subject"),
    )
    return top_findings.where("score IS NOT NULL").selectExpr(
        "year", "kind", "subject", "value", "evidence"
    )


def _build_candidates(
    df: DataFrame, subject_col: str, *candidate_structs: Column
) -> DataFrame:
    candidates = df.select(
        "year", col(subject_col).alias("subject"), inline(array(*candidate_structs))
    )
    return candidates.withColumn("score", expr("if(subject IS NULL, NULL, score)"))


def _highest(kind: str, value: Ratio, evidence: Ratio) -> Column:
    return _build_candidate_struct(kind, value, value.sort_key(), evidence)


def _lowest(kind: str, value: Ratio, evidence: Ratio) -> Column:
    return _build_candidate_struct(kind, value, (-1 * value).sort_key(), evidence)


def _build_candidate_struct(
    kind: str, value: Ratio, score: Column, evidence: Ratio
) -> Column:
    fields = {
        "kind": lit(kind),
        "value": value.value(),
        "score": score,
        "evidence": evidence.value(),
    }
    return struct(*(column.alias(name) for name, column in fields.items()))
