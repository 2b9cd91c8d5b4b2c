"""Maintain a summary table by month and product family, refreshed incrementally from ledger loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DecimalType

from pricefall.functions.calendar import MONTH, POSTED_DATE, YEAR
from pricefall.functions.measures import ASP
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.tallies import aggregate_measures
from pricefall.sources.parquet import PartitionedTable, save
from pricefall.sources.schemas import INT, LONG, TEXT, columns

_SUM_TYPE = DecimalType(24, 2)
_KEY_SCHEMA = columns(year=INT, month=INT, family=TEXT)
_METRIC_SCHEMA = columns(
    txn_count=LONG, total_lenses=LONG, net_revenue=_SUM_TYPE, rebate_amount=_SUM_TYPE
)


@dataclass(frozen=True)
class MonthlySummary:
    """The monthly summary table at ``path``. A load consists of all sales posted in one UTC calendar year.

    Duplicates of a sale share a posting timestamp and therefore a load, so totals are additive across loads. The
    table stores each load's metrics separately, along with the sales included in them.
    """

    spark: SparkSession
    path: str

    def refresh(self, ledger: DataFrame) -> list[int]:
        """Merge new sales into the summary one load at a time, and return the load years processed.

        A load is skipped only if its row count and ID checksum match a committed step, so a year may arrive in
        partial, out-of-order or overlapping batches. Each load is committed as it is merged and rewrites only
        the partitions with new sales.
        """
        self._table.recover()
        committed_steps = self._table.finished_steps()
        checksum_sql = "sum(CAST(xxhash64(transaction_id) AS decimal(19)))"
        load_stats = (
            ledger.groupBy(expr(f"year({POSTED_DATE})"))
            .agg(expr("count(*)"), expr(checksum_sql))
            .collect()
        )
        step_ids = {
            load_year: f"{load_year}_{row_count}_{checksum}"
            for load_year, row_count, checksum in sorted(load_stats)
        }
        pending_years = [
            load_year
            for load_year, step_id in step_ids.items()
            if step_id not in committed_steps
        ]
        for load_year in pending_years:
            self._merge(
                load_year,
                self._new_sales(ledger, load_year, step_ids[load_year]),
                step_ids[load_year],
            )
        return pending_years

    def finished_loads(self) -> list[int]:
        """Return the posting years that have a committed load."""
        return sorted(
            {int(step_id.partition("_")[0]) for step_id in self._table.finished_steps()}
        )

    def read(self) -> DataFrame:
        """Return the summary across all loads. ``restated_revenue`` is revenue posted after the sale year ended."""
        grouped = self._table.read().groupBy(_KEY_SCHEMA.names)
        restated_revenue = expr(
            "sum(if(load > year, net_revenue, 0)) AS restated_revenue"
        )
        return grouped.agg(
            *_sum_metrics(), expr("int(count(*)) AS loads"), restated_revenue
        ).select(
            *_KEY_SCHEMA.names,
            "txn_count",
            col("total_lenses").alias("volume"),
            "net_revenue",
            col("rebate_amount").alias("rebate_spend"),
            ASP.value().alias("asp"),
            "loads",
            "restated_revenue",
        )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, columns(*_KEY_SCHEMA, *_METRIC_SCHEMA, load=INT)
        )

    def _new_sales(self, ledger: DataFrame, load_year: int, step_id: str) -> DataFrame:
        """Save and return the load's unprocessed sales. They count as processed once ``step_id`` is committed."""
        # A plain range predicate on ``posted_at`` can be pushed down to skip the row groups of other loads.
        posted_sales = ledger.where(
            f"posted_at >= {_year_start_sql(load_year)} AND posted_at < {_year_start_sql(load_year + 1)}"
        )
        sales = deduplicate_sales(
            posted_sales,
            YEAR,
            MONTH,
            "family",
            "total_lenses",
            "net_revenue",
            "rebate_amount",
        )
        steps_dir = f"{self.path}/_counted/steps"
        if committed_paths := [
            f"{steps_dir}/{step}"
            for step in self._table.finished_steps()
            if step.startswith(f"{load_year}_")
        ]:
            sales = sales.join(
                self.spark.read.schema(sales.schema).parquet(*committed_paths),
                "transaction_id",
                "left_anti",
            )
        return save(sales, f"{steps_dir}/{step_id}")

    def _merge(self, load_year: int, sales: DataFrame, step_id: str) -> None:
        months = self._table.partitions_of(sales)
        new_totals = aggregate_measures(
            sales, *_KEY_SCHEMA.names, only=_METRIC_SCHEMA.names
        ).withColumn("load", lit(load_year))
        combined = self._table.read(months).unionByName(new_totals)
        self._table.replace(
            months,
            combined.groupBy(*_KEY_SCHEMA.names, "load").agg(*_sum_metrics()),
            step_id,
        )


def _sum_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in _METRIC_SCHEMA.names]


def _year_start_sql(year: int) -> str:
    return f"TIMESTAMP '{year}-01-01 00:00:00Z'"
