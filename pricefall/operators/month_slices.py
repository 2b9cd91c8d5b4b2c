"""Deduplicate or join sales by id in the same shuffle that partitions them by month.

Each month is hash-partitioned on ``transaction_id`` into a number of slices based on its row count, one per task.
Duplicates are co-located and each task writes one file for one month, so full rows are shuffled only once.
The input is counted first, so it should be materialized. It must include ``SALE_PARTITION_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from pricefall.operators.joins import null_safe_join
from pricefall.operators.periods import SALE_PARTITION_COLUMNS
from pricefall.sources.parquet import choose_bucket_count
from pricefall.sources.scratch import materialize

# Ids with more rows than this would skew their partition, so they are deduplicated before repartitioning.
HOT_KEY_THRESHOLD = 1_000

_SLICE = "_slice"


def deduplicate_by_month(sales: DataFrame) -> DataFrame:
    """Drop duplicate rows. Each output partition holds rows from a single month."""
    (partitioned,) = _repartition_by_slice(_deduplicate_hot_keys(sales))
    return partitioned.distinct().drop(_SLICE)


def left_join_by_month(sales: DataFrame, right: DataFrame) -> DataFrame:
    """Left join sales to ``right`` on month and id. Each output partition holds rows from a single month."""
    sales, right = _repartition_by_slice(sales, right)
    return sales.join(
        right, [*SALE_PARTITION_COLUMNS, _SLICE, "transaction_id"], "left"
    ).drop(_SLICE)


def _deduplicate_hot_keys(sales: DataFrame) -> DataFrame:
    """Deduplicate sales with more than ``HOT_KEY_THRESHOLD`` rows. Only ids are shuffled to detect them."""
    hot_keys = materialize(
        sales.groupBy("transaction_id").count().where(f"count > {HOT_KEY_THRESHOLD}")
    )
    if hot_keys.isEmpty():
        return sales
    deduplicated = sales.join(hot_keys, "transaction_id", "left_semi").distinct()
    return sales.join(hot_keys, "transaction_id", "left_anti").unionByName(deduplicated)


def _repartition_by_slice(sales: DataFrame, *other_dfs: DataFrame) -> list[DataFrame]:
    """Co-partition ``sales`` and ``other_dfs`` by slice, keeping only the months present in ``sales``."""
    month_rows, num_partitions = [], 0
    for *period, row_count in sales.groupBy(*SALE_PARTITION_COLUMNS).count().collect():
        year, month = ("int(NULL)" if value is None else value for value in period)
        month_rows.append(
            f"({year}, {month}, {num_partitions}, {choose_bucket_count(row_count)})"
        )
        num_partitions += choose_bucket_count(row_count)
    if not month_rows:
        return [
            df.where("false").withColumn(_SLICE, lit(0)) for df in (sales, *other_dfs)
        ]
    slice_ranges = broadcast(
        sales.sparkSession.sql(f"VALUES {', '.join(month_rows)}").toDF(
            *SALE_PARTITION_COLUMNS, "_first", "_slices"
        )
    )
    return [
        null_safe_join(df, slice_ranges, SALE_PARTITION_COLUMNS)
        .withColumn(
            _SLICE, expr("_first + int(pmod(xxhash64(transaction_id), _slices))")
        )
        .drop("_first", "_slices")
        .repartitionById(num_partitions, _SLICE)
        for df in (sales, *other_dfs)
    ]
