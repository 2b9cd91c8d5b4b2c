"""Query entry points that run the models on a data directory and return decimals as doubles.

Queries that take a ``year`` train on sales before that year and are applied to sales from that year onward.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricefall import policy
from pricefall.functions.exact import cast_decimals_to_double
from pricefall.models import (
    elasticity,
    forecast,
    optimizer,
    outliers,
    scaling,
    segments,
    share_caps,
)
from pricefall.models.redemption import RedemptionModel, promoted_sales
from pricefall.models.usual_discount import DiscountModel, get_valid_discount_sales
from pricefall.sources.scratch import new_scratch_path
from pricefall.sources.star import Star


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's price index, adjusted for product mix (portfolio = 100)."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        scaling.compute_mix_adjusted_price_index(star.ledger)
    )


def allocate_commitments(
    spark: SparkSession, data_dir: str, as_of: date = policy.REPORTING_DATE
) -> DataFrame:
    """Allocate each distributor's contracted volume across families, preserving the overall family mix."""
    star = Star.from_parquet(spark, data_dir)
    return scaling.allocate_commitments(star.ledger, star.contracts, as_of)


def rebalance_distributor_shares(
    spark: SparkSession, data_dir: str, cap_pct: float = policy.MAX_DISTRIBUTOR_SHARE
) -> DataFrame:
    """Compute revenue targets that cap every distributor's share of each regional family market."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(share_caps.cap_market_shares(star.ledger, cap_pct))


def discount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose discount is an outlier for their tier and family."""
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(outliers.find_discount_outliers(star.ledger))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each family's elasticity of order size with respect to net price."""
    star = Star.from_parquet(spark, data_dir)
    return elasticity.estimate_price_elasticity(star.ledger)


def family_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = policy.REPORTING_YEAR
) -> DataFrame:
    """Forecast each family's monthly lens volume a year ahead, alongside actuals."""
    star = Star.from_parquet(spark, data_dir)
    return forecast.forecast_family_demand(star.ledger, year)


def distributor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distributors into four segments by purchasing behaviour, as a check on the assigned tiers."""
    star = Star.from_parquet(spark, data_dir)
    return segments.cluster_distributors(star.ledger)


def redemption_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = policy.REPORTING_YEAR,
) -> DataFrame:
    """Predict each promoted sale's redemption probability and rebate accrual, and save the fitted model."""
    star = Star.from_parquet(spark, data_dir)
    training_sales, scoring_sales = _split_by_year(star.ledger, year)
    model = RedemptionModel.fit(promoted_sales(training_sales, star.promotions))
    model.save(f"{output_dir or new_scratch_path(spark, 'model')}/redemption_model")
    scored = model.score(promoted_sales(scoring_sales, star.promotions))
    return scored.selectExpr(
        "transaction_id", "promo_id", "redeemed", "probability", "expected_rebate"
    )


def expected_discount_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = policy.REPORTING_YEAR,
) -> DataFrame:
    """Compute each sale's expected and excess discount, and save the fitted model."""
    training_sales, scoring_sales = _split_by_year(
        Star.from_parquet(spark, data_dir).ledger, year
    )
    model = DiscountModel(
        spark, f"{output_dir or new_scratch_path(spark, 'model')}/discount_model"
    )
    model.fit(get_valid_discount_sales(training_sales))
    return cast_decimals_to_double(model.score(get_valid_discount_sales(scoring_sales)))


def optimize_prices_and_rewards(
    spark: SparkSession,
    data_dir: str,
    base_year: int = policy.REPORTING_YEAR,
    price_cut_pct: int = optimizer.PRICE_LIMITS.cut,
    price_rise_pct: int = optimizer.PRICE_LIMITS.rise,
    reward_cut_pct: int = optimizer.REWARD_LIMITS.cut,
    reward_rise_pct: int = optimizer.REWARD_LIMITS.rise,
) -> DataFrame:
    """Next year's list prices and campaign rewards, chosen for the most margin after rebates.

    No change exceeds the given percents. ``limited_by`` says which limit, if any, a choice ran into.
    """
    limits = optimizer.ChangeLimits(
        price_cut_pct, price_rise_pct
    ), optimizer.ChangeLimits(reward_cut_pct, reward_rise_pct)
    return optimizer.optimize(Star.from_parquet(spark, data_dir), base_year, *limits)


def _split_by_year(ledger: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    is_before_year = col("transaction_date") < date(year, 1, 1)
    return ledger.where(is_before_year), ledger.where(~is_before_year)
