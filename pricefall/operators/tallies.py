"""Aggregate sales into the additive measures defined in :mod:`pricefall.functions.measures`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, element_at, expr, first

from pricefall.functions.measures import AGGREGATIONS


def aggregate_measures(
    sales: DataFrame, *keys: str | Column, only: Iterable[str] = AGGREGATIONS
) -> DataFrame:
    """Group by columns or SQL expressions and compute each measure whose source columns are in ``sales``.

    ``sales`` holds ledger rows or, if it has a ``txn_count`` column, finer-grained aggregates to roll up.
    Spark prunes measures that are unused downstream and never reads their source columns.
    """
    available_cols = {"*", *sales.columns}
    if "txn_count" in available_cols:
        agg_exprs = [
            expr(f"sum({name}) AS {name}") for name in only if name in available_cols
        ]
    else:
        agg_exprs = measure_aggregates(
            name for name in only if available_cols.issuperset(AGGREGATIONS[name][1:])
        )
    return sales.groupBy(
        *(expr(key) if isinstance(key, str) else key for key in keys)
    ).agg(*agg_exprs)


def measure_aggregates(names: Iterable[str]) -> list[Column]:
    """Build the aggregate expressions that compute the named measures from ledger rows."""
    measures = {name: AGGREGATIONS[name] for name in names}
    return [
        expr(f"{aggregate(*source_cols)} AS {name}")
        for name, (aggregate, *source_cols) in measures.items()
    ]


def grand_total(df: DataFrame, *columns: str) -> Column:
    """Return a scalar subquery that sums ``columns`` over all groups into a struct.

    Unlike an unpartitioned window, it does not move all groups into one task. Spark reuses the shuffle
    exchange of ``df``, avoiding a second scan, if the caller uses exactly the same ``columns``.
    """
    return df.agg(_sum_struct(columns)).scalar()


def with_total(df: DataFrame, per_year: bool = False) -> DataFrame:
    """Add a ``total`` struct with the :func:`grand_total` of each measure, either overall or for the row's year."""
    measure_cols = [name for name in df.columns if name in AGGREGATIONS]
    if not per_year:
        return df.withColumn("total", grand_total(df, *measure_cols))
    yearly_totals = df.groupBy("year").agg(_sum_struct(measure_cols).alias("total"))
    totals_map = yearly_totals.agg(
        expr("map_from_entries(collect_list(struct(year, total)))")
    )
    return df.withColumn("total", element_at(totals_map.scalar(), col("year")))


def with_prior_period(
    df: DataFrame, keys: Sequence[str], period_sql: str, *columns: str
) -> DataFrame:
    """Add ``prior_<column>`` from the immediately preceding period number, or null if that period has no row.

    ``df`` has one row per key and period, so each window partition is bounded by the number of periods.
    """
    prior_window = (
        Window.partitionBy(*keys).orderBy(expr(period_sql)).rangeBetween(-1, -1)
    )
    return df.withColumns(
        {f"prior_{name}": first(name).over(prior_window) for name in columns}
    )


def _sum_struct(columns: Iterable[str]) -> Column:
    return expr(
        "struct({})".format(", ".join(f"sum({name}) AS {name}" for name in columns))
    )
