"""Year-ahead forecast of monthly lens volume by product family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pricefall.functions.calendar import MONTH, YEAR
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.tallies import aggregate_measures
from pricefall.sources.scratch import materialize

# Sales counts at which a family's observed seasonality or growth is weighted equally with the prior.
_SEASONALITY_PRIOR_WEIGHT = 100
_GROWTH_PRIOR_WEIGHT = 300


def forecast_family_demand(ledger: DataFrame, year: int) -> DataFrame:
    """Forecast monthly volume for ``year`` from earlier sales only, alongside actuals and a flat baseline.

    A few bulk orders make monthly volume far noisier than the monthly sales count. The model therefore
    forecasts the count, as last year's level times growth times a seasonal factor, and multiplies by the
    family's mean order size. Families with few sales are shrunk toward pooled seasonality and zero growth.
    """
    valid_sales = ledger.where(
        f"family IS NOT NULL AND transaction_date <= DATE '{year}-12-31'"
    )
    monthly_totals = materialize(
        aggregate_measures(
            deduplicate_sales(valid_sales, "family", YEAR, MONTH, "total_lenses"),
            "family",
            "year",
            "month",
        )
    )
    history = monthly_totals.where(f"year < {year}")
    actuals = monthly_totals.where(f"year = {year}").selectExpr(
        "family", "month", "total_lenses AS actual_lenses"
    )
    return (
        _with_seasonality(_compute_family_trends(history, year), history)
        .join(actuals, ["family", "month"], "left")
        .selectExpr(
            "family",
            f"make_date({year}, month, 1) AS month_start",
            "coalesce(actual_lenses, 0) AS actual_lenses",
            "baseline_lenses",
            "greatest(monthly_sales * growth * season * order_size, 0) AS forecast_lenses",
        )
    )


def _compute_family_trends(history: DataFrame, year: int) -> DataFrame:
    """Compute each family's age in months, last year's mean monthly sales count, growth and mean order size."""
    family_stats = history.groupBy("family").agg(
        expr(f"max(({year} - year) * 12 - month + 1) AS age"),
        expr("sum(txn_count) AS all_sales"),
        expr(f"sum(if(year = {year - 1}, txn_count, 0)) AS last_year"),
        expr(f"sum(if(year = {year - 2}, txn_count, 0)) AS year_before"),
        expr("sum(total_lenses) / sum(txn_count) AS order_size"),
        expr(f"sum(if(year = {year - 1}, total_lenses, 0)) / 12 AS baseline_lenses"),
    )
    growth_sql = (
        f"(last_year + {_GROWTH_PRIOR_WEIGHT}) / (year_before + {_GROWTH_PRIOR_WEIGHT})"
    )
    return family_stats.selectExpr(
        "*",
        "last_year / least(age, 12) AS monthly_sales",
        f"if(age >= 24, least({growth_sql}, 2), 1) AS growth",
    )


def _with_seasonality(trends: DataFrame, history: DataFrame) -> DataFrame:
    """Expand each family to 12 months with a seasonal factor: the smoothed ratio of observed to evenly distributed sales."""
    observed_counts = history.groupBy("family", "month").agg(
        expr("sum(txn_count) AS seen")
    )
    family_months = (
        trends.selectExpr("*", "explode(sequence(1, 12)) AS month")
        .join(observed_counts, ["family", "month"], "left")
        .fillna({"seen": 0})
        .selectExpr("*", "all_sales / age * ((age + month - 1) div 12) AS even")
    )
    pooled_seasonality = family_months.groupBy("month").agg(
        expr("(sum(seen) + 1) / (sum(even) + 1) AS common_season")
    )
    seasonality_sql = f"(seen + {_SEASONALITY_PRIOR_WEIGHT} * common_season) / (even + {_SEASONALITY_PRIOR_WEIGHT})"
    return family_months.join(broadcast(pooled_seasonality), "month").selectExpr(
        "*", f"{seasonality_sql} AS season"
    )
