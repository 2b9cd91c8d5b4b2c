"""Deduplication and top-N operators. Each reduces hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, lit

from pricefall.sources.scratch import materialize

# Marker column indicating that a ledger is already deduplicated.
_DEDUPLICATED_MARKER = "_each_once"


def deduplicate_sales(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``transaction_id``, with the given columns or SQL expressions.

    Ledger rows with the same id are exact duplicates, so comparing only the selected columns is sufficient.
    """
    sales = ledger.selectExpr("transaction_id", *columns)
    return sales if _DEDUPLICATED_MARKER in ledger.columns else sales.distinct()


def materialize_deduplicated_sales(ledger: DataFrame, *columns: str) -> DataFrame:
    """Materialize deduplicated columns for reuse across reports, so :func:`deduplicate_sales` can skip its shuffle."""
    return materialize(deduplicate_sales(ledger, *columns)).withColumn(
        _DEDUPLICATED_MARKER, lit(True)
    )


def top(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Each task emits at most ``limit`` rows."""
    # The limit produces a single sorted partition, so the generated ids are consecutive from 0.
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .selectExpr("*", "int(monotonically_increasing_id()) + 1 AS position")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1.

    Spark plans this as a window group limit: each task emits at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key, comparing the columns from left to right."""
    return first_per_key(df, keys, [desc(column) for column in version_cols])


def desc_with_tiebreakers(measure: Column | str, *tiebreakers: str) -> list[Column]:
    """Build a total ordering: ``measure`` descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [desc_nulls_last(measure), *asc_by_keys(*tiebreakers)]


def asc_by_keys(*keys: str) -> list[Column]:
    """Build an ascending sort expression for each key, with nulls last."""
    return [asc_nulls_last(key) for key in keys]
