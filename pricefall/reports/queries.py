"""Report queries that read from a data directory and return decimal columns as doubles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricefall import policy
from pricefall.functions.exact import cast_decimals_to_double
from pricefall.reports import (
    acquisition,
    audits,
    bridges,
    cannibalization,
    channel,
    concentration,
    contracts,
    discounts,
    parity,
    pricing,
    promotions,
    sketches,
    trends,
)
from pricefall.sources.parquet import read_table, save
from pricefall.sources.schemas import ORDER_LINES, REWARD_PROPOSALS
from pricefall.sources.scratch import new_scratch_path
from pricefall.sources.star import Star


def quarterly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded volume, revenue, price, discount, margin and rebate KPIs per quarter."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(trends.quarterly_kpis(star.ledger))


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded volume, revenue, margin and rebate spend per quarter."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(trends.quarterly_summary(star.ledger))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded revenue, volume, discount, margin, rebates and average selling price per month."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(trends.monthly_trend(star.ledger))


def monthly_price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realized net price with list price for each month."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(trends.monthly_price_realization(star.ledger))


def family_deep_dive(
    spark: SparkSession, data_dir: str, family: str = policy.FLAGSHIP_FAMILY
) -> DataFrame:
    """Return monthly price, discount, margin and rebate metrics for one product family."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(trends.family_deep_dive(star.ledger, family))


def family_qoq_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter revenue, price and volume growth per family."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(trends.family_qoq_growth(star.ledger))


def price_change_impact(
    spark: SparkSession, data_dir: str, split_month: int = policy.UPLIFT_MONTH
) -> DataFrame:
    """Compare each family's price and volume before and after the mid-year price increase."""
    star = Star.from_parquet(spark, data_dir)
    return trends.price_change_impact(star.ledger, split_month)


def price_change_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume each list price increase shifted to other products in the same segment."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        cannibalization.price_change_cannibalization(star.ledger, star.products)
    )


def rolling_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's rolling 28-day average selling price with the preceding 28 days."""
    star = Star.from_parquet(spark, data_dir)
    return trends.rolling_product_price(star.ledger)


def family_pricing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and margin per catalogue family and segment, benchmarked against competitors."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        pricing.family_pricing_matrix(star.ledger, star.products, star.competitors)
    )


def pricing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a pricing action for each product and estimate the gain from a 2% increase."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        pricing.pricing_recommendations(star.ledger, star.products, star.competitors)
    )


def family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and market position per family and segment as sold, including retired products."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        pricing.family_summary(star.ledger, star.competitors)
    )


def competitor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitor benchmark price per segment, with its sample size and revenue share."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        pricing.competitor_benchmark(star.ledger, star.competitors)
    )


def price_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price gap to competitors and the revenue gain from a 2% increase."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        pricing.price_opportunities(star.ledger, star.products, star.competitors)
    )


def top_price_actions(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the products that gain most from a 2% increase, with the recommended action for each."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        pricing.top_price_actions(star.ledger, star.products, star.competitors, limit)
    )


def price_increase_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's incremental annual revenue from price increases of 2%, 3% and 5%."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(pricing.price_increase_scenarios(star.ledger))


def product_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's net price distribution and the revenue lost on sales below its median price."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(pricing.product_price_bands(star.ledger))


def pocket_margin_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waterfall from list revenue to pocket margin as a cube over year, region, tier and family."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(bridges.pocket_margin_cube(star.ledger))


def price_volume_mix_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each family's year-over-year revenue change into price, volume, mix and product range effects."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(bridges.price_volume_mix_bridge(star.ledger))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's monthly price index, adjusted for product mix."""
    star = Star.from_parquet(spark, data_dir)
    return bridges.like_for_like_price_index(star.ledger)


def discount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, revenue and margin per discount band."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(discounts.discount_distribution(star.ledger))


def discount_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each distributor's discounts against its tier's range and its contract."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        discounts.discount_compliance(star.ledger, star.contracts)
    )


def discount_ceiling_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the revenue recoverable by capping discounts at each tier's ceiling."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(discounts.discount_ceiling_recovery(star.ledger))


def distributor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's share, discount, margin and volume-weighted price index."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(channel.distributor_scorecard(star.ledger))


def distributor_contract_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's performance metrics with its latest contract terms."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        channel.distributor_contract_scorecard(
            star.ledger, star.distributors, star.contracts
        )
    )


def distributor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth per distributor."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(channel.distributor_growth(star.ledger))


def distributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down year-over-year revenue change by churned, shrinking, growing and new accounts."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(channel.distributor_retention(star.ledger))


def growth_rebate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the cost of a 1% rebate on quarterly revenue above 110% of the previous quarter."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(channel.growth_rebate(star.ledger))


def distributor_risk(
    spark: SparkSession, data_dir: str, year: int = policy.REPORTING_YEAR
) -> DataFrame:
    """Assess each distributor's concentration, decline and renewal risk at year end."""
    star = Star.from_parquet(spark, data_dir)
    risk_df = channel.distributor_risk(
        star.ledger, star.distributors, star.contracts, year
    )
    return risk_df.drop("distributor_name", "net_revenue", "prior_revenue")


def distributor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all distributors by annual revenue, with cumulative shares."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(channel.distributor_pareto(star.ledger))


def distributor_name_match(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = policy.WATCHED_NAME_TERMS
) -> DataFrame:
    """Find distributors whose ledger names contain the search terms, with the sales under those names."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(channel.distributor_name_match(star.ledger, terms))


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the channel's Herfindahl-Hirschman index (HHI) from rounded shares."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(concentration.concentration_hhi(star.ledger))


def concentration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel's unrounded concentration index and top share."""
    star = Star.from_parquet(spark, data_dir)
    return concentration.concentration_summary(star.ledger)


def market_concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration and the top distributor per quarter, region and family."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        concentration.market_concentration_trend(star.ledger)
    )


def contract_renewals(
    spark: SparkSession, data_dir: str, as_of: date = policy.REPORTING_DATE
) -> DataFrame:
    """Classify contracts as expired, due for renewal or active on the ``as_of`` date."""
    star = Star.from_parquet(spark, data_dir)
    return contracts.contract_renewals(star.contracts, as_of)


def renewal_exposure(
    spark: SparkSession, data_dir: str, year: int = policy.REPORTING_YEAR
) -> DataFrame:
    """Return the share of a year's revenue due for renewal in each month."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        contracts.renewal_exposure(star.ledger, star.contracts, year)
    )


def contract_discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounts in excess of the effective contract's terms, and sales without a contract."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        contracts.contract_discount_leakage(star.ledger, star.contracts)
    )


def commitment_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lenses purchased in each contract year with the volume commitment."""
    star = Star.from_parquet(spark, data_dir)
    return contracts.commitment_attainment(star.ledger, star.contracts)


def promotion_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded ROI of each campaign in the promotions table."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        promotions.promotion_roi(star.ledger, star.promotions)
    )


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded cost, revenue, margin and ROI per campaign, covering all paid rebates."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        promotions.promotion_summary(star.ledger, star.promotions)
    )


def eligible_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible promotions for each open order, in order of precedence."""
    star = Star.from_parquet(spark, data_dir)
    order_lines = read_table(spark, data_dir, ORDER_LINES)
    return cast_decimals_to_double(
        promotions.eligible_promotions(order_lines, star.products, star.promotions)
    )


def redemption_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible, attributed and redeemed sales per promotion."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        promotions.redemption_funnel(star.ledger, star.promotions)
    )


def promotion_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales each promotion lost to a higher-priority one, and the cost of that priority order."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        promotions.promotion_collisions(star.ledger, star.promotions)
    )


def rebate_restructure_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rebate savings under the analysts' proposed rewards."""
    star = Star.from_parquet(spark, data_dir)
    proposals = read_table(spark, data_dir, REWARD_PROPOSALS)
    return cast_decimals_to_double(
        promotions.rebate_restructure_savings(star.ledger, proposals)
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental revenue, using the other families as a control group."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        promotions.promotion_lift(star.ledger, star.promotions)
    )


def promotion_pull_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's post-promotion dip and its lift net of pulled-forward sales."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        promotions.promotion_pull_forward(star.ledger, star.promotions)
    )


def promotion_buyer_acquisition(
    spark: SparkSession, data_dir: str, days: int = 180
) -> DataFrame:
    """Break down each promotion's rebates and buyer retention by new, switching and existing buyers."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        acquisition.promotion_buyer_acquisition(star.ledger, days)
    )


def promotion_roi_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each promotion's revenue ROI."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(promotions.promotion_roi_intervals(star.ledger))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the star schema."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(audits.dataset_profile(star))


def audit_ledger_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose stored quantities, prices and amounts do not reconcile."""
    star = Star.from_parquet(spark, data_dir)
    return audits.audit_ledger_amounts(star.ledger)


def audit_rebates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rebate against the applicable promotion."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(audits.audit_rebates(star.ledger, star.promotions))


def audit_price_parity(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    low: float = 0.97,
    high: float = 1.03,
) -> DataFrame:
    """Find sales priced over 3% (by default) from what other same-tier distributors recently paid for the product."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        parity.audit_price_parity(star.ledger, days, low, high)
    )


def month_end_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue was booked by month end, and 7 and 30 days later."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(audits.month_end_completeness(star.ledger))


def audit_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and referential integrity violations in the star schema."""
    star = Star.from_parquet(spark, data_dir)
    return audits.audit_star_integrity(star)


def rebate_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of paid rebates, stratified by promotion, with sampling weights."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(audits.rebate_audit_sample(star.ledger, size, seed))


def number_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive document numbers to all sales in date order."""
    star = Star.from_parquet(spark, data_dir)
    return audits.number_transactions(star.ledger)


def approx_discount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate discount percentiles per quarter and tier from a histogram."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(discounts.discount_percentiles(star.ledger))


def frequent_distributor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent distributor-product pairs."""
    star = Star.from_parquet(spark, data_dir)
    return sketches.frequent_distributor_products(star.ledger)


def approx_distributor_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches per family, then estimate distinct distributors by month, quarter and year."""
    base_dir = output_dir or new_scratch_path(spark, "reach")
    monthly_sketches = sketches.monthly_reach_sketches(
        Star.from_parquet(spark, data_dir).ledger
    )
    return sketches.distributor_reach(
        save(monthly_sketches, f"{base_dir}/monthly_reach")
    )
