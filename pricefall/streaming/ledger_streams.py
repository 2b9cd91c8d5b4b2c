"""Streaming jobs on the ledger: quarterly and weekly metrics, promotion spend and lapsed distributors.

Each job stores its tables and checkpoint under ``output_dir``. It merges every micro-batch into a running
aggregate, so no sale is read twice, and derives the ``figures`` table from that aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, datediff, expr, lead

from pricefall.functions.calendar import POSTED_DATE, QUARTER, WEEK_START, YEAR
from pricefall.functions.exact import ratio
from pricefall.functions.measures import (
    ASP,
    IS_REBATED,
    MEAN_DISCOUNT,
    MEAN_MARGIN,
    REALIZATION,
)
from pricefall.functions.ratings import classify_roi
from pricefall.operators.tallies import aggregate_measures
from pricefall.sources.parquet import create_empty_df, read_folder, save
from pricefall.sources.schemas import LEDGER
from pricefall.sources.star import Star
from pricefall.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    RunningStream,
    Trigger,
    append_batch,
    computed,
    deduplicate_stream,
    merge_batch_summary,
    start,
)

_SALE_KEYS = ("transaction_id", "transaction_date")

# The ledger columns that each job reads.
QUARTERLY_INPUT_SCHEMA = LEDGER.pick(
    *_SALE_KEYS,
    "distributor_tier",
    "total_lenses",
    "net_revenue",
    "rebate_amount",
    "discount_pct",
    "margin_pct",
)
WEEKLY_INPUT_SCHEMA = LEDGER.pick(
    *_SALE_KEYS, "family", "total_lenses", "gross_revenue", "net_revenue", "posted_at"
)
SPEND_INPUT_SCHEMA = LEDGER.pick(
    *_SALE_KEYS, "rebate_promo_id", "net_revenue", "rebate_amount"
)
ACTIVITY_INPUT_SCHEMA = LEDGER.pick(
    "distributor_id", "transaction_date", "total_lenses"
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate table under ``folder``, with transforms to summarize a batch, merge summaries and build the output."""

    folder: str
    summarize: Transform
    combine: Transform
    present: Transform

    @classmethod
    def of_tallies(
        cls, output_dir: str, keys: Sequence[str], build_output: Transform
    ) -> IncrementalAggregate:
        """Create an aggregate whose output is derived from running totals grouped by ``keys``."""

        def aggregate_by_keys(df: DataFrame) -> DataFrame:
            return aggregate_measures(df, *keys)

        return cls(output_dir, aggregate_by_keys, aggregate_by_keys, build_output)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the aggregate and rewrite the output. Idempotent for a given ``batch_id``."""
        summary_df = merge_batch_summary(
            self.summarize(batch_df), self.combine, f"{self.folder}/summary", batch_id
        )
        save(self.present(summary_df), f"{self.folder}/figures")

    def follow(
        self,
        stream_df: DataFrame,
        trigger: Trigger,
        write_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> RunningStream:
        """Start a streaming query that updates the aggregate. A custom ``write_batch`` must call :meth:`update`."""
        spark = stream_df.sparkSession
        schema = self.present(
            self.summarize(create_empty_df(spark, stream_df.schema))
        ).schema
        query = start(stream_df, write_batch or self.update, self.folder, trigger)
        return RunningStream(
            query, lambda: read_folder(spark, f"{self.folder}/figures", schema)
        )


def start_quarterly_kpis_stream(
    ledger_df: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> RunningStream:
    """Maintain pricing KPIs per quarter and distributor tier from deduplicated sales."""
    keys = ("year", "quarter", "distributor_tier")

    def compute_kpis(totals_df: DataFrame) -> DataFrame:
        return totals_df.select(
            *keys,
            expr("txn_count AS transactions"),
            expr("rebated_count AS rebated_sales"),
            "total_lenses",
            "net_revenue",
            expr("rebate_amount AS rebate_spend"),
            ASP.value().alias("asp"),
            MEAN_DISCOUNT.value().alias("avg_discount"),
            MEAN_MARGIN.value().alias("avg_margin"),
        )

    sales_df = deduplicate_stream(
        ledger_df.select(QUARTERLY_INPUT_SCHEMA.names)
    ).selectExpr("*", YEAR, QUARTER)
    return IncrementalAggregate.of_tallies(output_dir, keys, compute_kpis).follow(
        sales_df, trigger
    )


def start_weekly_realization_stream(
    ledger_df: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    grace_days: int = 14,
) -> RunningStream:
    """Maintain weekly price metrics per family from deduplicated sales. A week closes ``grace_days`` after its Sunday.

    Sales posted after the cutoff do not change the week's metrics. They are counted in separate columns and
    written to ``late_sales``. Lateness is based on ``posted_at``, not on processing time.
    """

    def compute_weekly_metrics(totals_df: DataFrame) -> DataFrame:
        on_time_measures = ("txn_count", "total_lenses", "net_revenue", "gross_revenue")
        weekly_df = totals_df.groupBy("week_start", "family").agg(
            *(
                expr(f"sum(if(is_late, 0, {name})) AS {name}")
                for name in on_time_measures
            ),
            expr("sum(if(is_late, txn_count, 0)) AS late_count"),
            expr("sum(if(is_late, net_revenue, 0)) AS late_revenue"),
        )
        return weekly_df.select(
            "week_start",
            "family",
            "txn_count",
            expr("total_lenses AS volume"),
            "net_revenue",
            ASP.value().alias("asp"),
            (100 * REALIZATION).value().alias("realization_pct"),
            "late_count",
            "late_revenue",
        )

    aggregate = IncrementalAggregate.of_tallies(
        output_dir, ("week_start", "family", "is_late"), compute_weekly_metrics
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df) as materialized_df:
            append_batch(
                materialized_df.where("is_late").drop("is_late"),
                f"{output_dir}/late_sales",
                batch_id,
            )
            aggregate.update(materialized_df, batch_id)

    is_late_expr = f"{POSTED_DATE} >= date_add(week_start, {7 + grace_days}) AS is_late"
    sales_df = deduplicate_stream(
        ledger_df.select(WEEKLY_INPUT_SCHEMA.names)
    ).selectExpr("*", WEEK_START, is_late_expr)
    return aggregate.follow(sales_df, trigger, write_batch)


def start_promotion_spend_stream(
    ledger_df: DataFrame,
    star: Star,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> RunningStream:
    """Maintain daily spend, cumulative spend and ROI for each known promotion from deduplicated sales.

    The aggregate stores only daily totals. Cumulative sums are computed on output, so a late sale corrects later days.
    """
    cumulative_window = Window.partitionBy("promo_id").orderBy("transaction_date")
    roi_to_date = ratio("revenue_to_date", "spend_to_date")

    def compute_cumulative_metrics(daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.join(star.promotions, "promo_id", "left_semi")
            .select(
                "promo_id",
                "transaction_date",
                expr("txn_count AS redemptions"),
                expr("rebate_amount AS spend"),
                F.sum("rebate_amount").over(cumulative_window).alias("spend_to_date"),
                F.sum("net_revenue").over(cumulative_window).alias("revenue_to_date"),
            )
            .withColumns(
                {
                    "roi_to_date": roi_to_date.value(),
                    "status": classify_roi(roi_to_date),
                }
            )
        )

    rebated_df = ledger_df.where(
        f"{IS_REBATED} AND rebate_promo_id IS NOT NULL"
    ).select(SPEND_INPUT_SCHEMA.names)
    sales_df = deduplicate_stream(rebated_df).withColumnRenamed(
        "rebate_promo_id", "promo_id"
    )
    return IncrementalAggregate.of_tallies(
        output_dir, ("promo_id", "transaction_date"), compute_cumulative_metrics
    ).follow(sales_df, trigger)


def start_lapsed_distributors_stream(
    ledger_df: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    silent_days: int = 90,
) -> RunningStream:
    """Track every inactivity gap longer than ``silent_days`` after a distributor's purchase.

    An ongoing gap has a null ``next_sale_date`` and is measured to the ledger's latest date. Purchases are
    sessionized, so the aggregate holds one row for a continuously active distributor regardless of volume. A late
    sale can add, extend or merge sessions but never split one, and duplicate rows have no effect.
    """
    distributor_window = Window.partitionBy("distributor_id").orderBy(
        "first_sale_date", "last_sale_date"
    )
    session_bounds = (
        expr("min(first_sale_date) AS first_sale_date"),
        expr("max(last_sale_date) AS last_sale_date"),
    )

    def build_partial_sessions(batch_df: DataFrame) -> DataFrame:
        # Returns and direct sales get a null distributor ID, so they only advance the ledger's latest date.
        purchases_df = batch_df.selectExpr(
            "if(total_lenses > 0, distributor_id, NULL) AS distributor_id",
            "transaction_date AS first_sale_date",
            "transaction_date AS last_sale_date",
        )
        # No gap within a tumbling window of this size can exceed the threshold, so its purchases share a session.
        date_bucket = expr(
            f"floor(unix_date(last_sale_date) / {silent_days + 1}) AS block"
        )
        return (
            purchases_df.groupBy("distributor_id", date_bucket)
            .agg(*session_bounds)
            .drop("block")
        )

    def merge_sessions(sessions_df: DataFrame) -> DataFrame:
        previous_end = F.max("last_sale_date").over(
            distributor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "follows_silence",
                datediff("first_sale_date", previous_end) > silent_days,
            )
            .withColumn("spell", count_if("follows_silence").over(distributor_window))
            .groupBy("distributor_id", "spell")
            .agg(*session_bounds)
            .drop("spell")
        )

    def find_inactivity_gaps(sessions_df: DataFrame) -> DataFrame:
        latest_date = sessions_df.selectExpr("max(last_sale_date)").scalar()
        return (
            sessions_df.where("distributor_id IS NOT NULL")
            .withColumn(
                "next_sale_date", lead("first_sale_date").over(distributor_window)
            )
            .withColumn(
                "days_silent",
                datediff(coalesce("next_sale_date", latest_date), "last_sale_date"),
            )
            .where(f"days_silent > {silent_days}")
            .drop("first_sale_date")
        )

    return IncrementalAggregate(
        output_dir, build_partial_sessions, merge_sessions, find_inactivity_gaps
    ).follow(ledger_df.select(ACTIVITY_INPUT_SCHEMA.names), trigger)
