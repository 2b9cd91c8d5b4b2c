"""Distributed row numbering, running sums and lag/lead for windows too large for one task.

A standard window sends all rows of a key to one task. These operators range-partition the rows into slices of
similar size, process each independently, and carry state across slice boundaries with one summary row per slice.
The slices are materialized so that downstream steps and retries see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pricefall.operators.joins import null_safe_join
from pricefall.sources.scratch import materialize

_SLICE = "_slice"

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using one shuffle. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_stamp", monotonically_increasing_id()))
    slice_id_sql = f"int(shiftright(_stamp, {_ROW_BITS}))"
    row_counts = dict(indexed.groupBy(expr(slice_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(slice_id, 0) for slice_id in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_sql = "array({})[{}]".format(
        ", ".join(f"{offset}L" for offset in offsets), slice_id_sql
    )
    return indexed.withColumn(
        output_col, expr(f"{offset_sql} + (_stamp & {2**_ROW_BITS - 1})")
    ).drop("_stamp")


@dataclass(frozen=True)
class WindowFunction:
    """A window function in three phases: aggregate each slice, propagate state across slices, then evaluate per row."""

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[WindowSpec, Column], Column]


def running_sum(expression: str) -> WindowFunction:
    """Return the cumulative sum of a non-null SQL expression, including the current row."""
    total = F.sum(expr(expression))
    start = Window.unboundedPreceding
    return WindowFunction(
        summary=lambda _sort_key: total,
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(start, -1)
        ),
        value=lambda window, carry: total.over(window.rowsBetween(start, 0))
        + zeroifnull(carry),
    )


def lag_value(column: str) -> WindowFunction:
    """Return the previous row's value of a non-null column."""
    return _make_offset_function(column, max_by, 1)


def lead_value(column: str) -> WindowFunction:
    """Return the next row's value of a non-null column."""
    return _make_offset_function(column, min_by, -1)


def _make_offset_function(
    column: str, boundary_agg: Callable[[str, Column], Column], offset: int
) -> WindowFunction:
    return WindowFunction(
        summary=lambda sort_key: boundary_agg(column, sort_key),
        carry=lambda summary, window: lag(summary, offset).over(window),
        value=lambda window, carry: coalesce(lag(column, offset).over(window), carry),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """An ordered window per key whose functions run in parallel, even for heavily skewed keys."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Range-partition ``df``. ``order_by`` lists ascending SQL expressions that must have no ties within a key."""
        partitioned = df.repartitionByRange(*keys, *map(expr, order_by))
        return cls(
            materialize(partitioned.withColumn(_SLICE, spark_partition_id())),
            keys,
            order_by,
        )

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far, without the internal slice id."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: str) -> SlicedWindow:
        """Filter the rows and materialize the result, so earlier steps are not recomputed."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_running_sums(self, **expressions: str) -> SlicedWindow:
        """Add a :func:`running_sum` column for each named SQL expression."""
        return self.with_columns(
            **{
                name: running_sum(expression)
                for name, expression in expressions.items()
            }
        )

    def with_columns(self, **functions: WindowFunction) -> SlicedWindow:
        """Add a column for each named window function, using two scans regardless of the number of functions."""
        row_window = Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(expr, self.order)
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        sort_key = struct(*map(expr, self.order))
        summaries = self.sliced.groupBy(*self.keys, _SLICE).agg(
            *(func.summary(sort_key).alias(name) for name, func in functions.items())
        )
        carry = struct(
            *(
                func.carry(col(name), slice_window).alias(name)
                for name, func in functions.items()
            )
        )
        spans_slices = count("*").over(Window.partitionBy(*self.keys)) > 1
        carry_state = summaries.select(
            *self.keys, _SLICE, when(spans_slices, carry).alias("_carry")
        )
        # Only one key can span each slice boundary, so at most two rows per slice are broadcast.
        boundary_state = broadcast(carry_state.where("_carry IS NOT NULL"))
        values = {
            name: func.value(row_window, col("_carry")[name])
            for name, func in functions.items()
        }
        joined = null_safe_join(
            self.sliced, boundary_state, [*self.keys, _SLICE], "left"
        )
        return replace(self, sliced=joined.withColumns(values).drop("_carry"))
