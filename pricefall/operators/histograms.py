"""Exact percentiles of low-cardinality values, such as prices and discounts with four decimal places.

They are computed from a histogram with one row per value, which avoids sorting a large group's sales in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricefall.operators.tallies import aggregate_measures


def build_cumulative_histogram(
    sales: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate by key and value, adding each key's cumulative (``up_to``) and total (``in_all``) sale counts."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    frame_ends = {"up_to": Window.currentRow, "in_all": Window.unboundedFollowing}
    return aggregate_measures(sales, *keys, value_col).withColumns(
        {
            name: F.sum("txn_count").over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )


def percentile_reached_sql(percent: int) -> str:
    """Return a SQL predicate for histogram rows whose cumulative share of sales is at least ``percent``."""
    return f"100 * up_to >= {percent} * in_all"


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over a key's histogram, without interpolation."""
    return expr(f"min({value_col}) FILTER (WHERE {percentile_reached_sql(percent)})")
