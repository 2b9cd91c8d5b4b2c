"""Streaming job entry points. Each replays a table from a data folder in micro-batches and returns the final result.

Tables and checkpoints are written to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same ``output_dir`` resumes an interrupted replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc
from pyspark.sql.types import StructType

from pricefall.functions.exact import cast_decimals_to_double
from pricefall.sources.parquet import read_table, table_path
from pricefall.sources.schemas import LEDGER, ORDER_LINES
from pricefall.sources.scratch import new_scratch_path
from pricefall.sources.star import Star
from pricefall.streaming import ledger_streams, order_streams
from pricefall.streaming.runtime import replay


def stream_price_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price orders and attribute rebates as they arrive, logging each valid revision exactly once."""
    job_dir = output_dir or new_scratch_path(spark, "priced-orders")
    star = Star.from_parquet(spark, data_dir)
    priced_df = order_streams.start_order_pricing_stream(
        _replay_orders(spark, data_dir, job_dir), star, job_dir
    ).finish()
    sale_columns = (
        "transaction_id",
        "revision",
        "transaction_date",
        "family",
        "distributor_tier",
    )
    return cast_decimals_to_double(
        priced_df.selectExpr(
            *sale_columns,
            "total_lenses",
            "net_revenue",
            "eligible_promo_id",
            "rebate_amount",
        )
    )


def stream_current_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live order book as revisions and cancellations arrive, and return its monthly totals."""
    job_dir = output_dir or new_scratch_path(spark, "order-book")
    monthly_counts_df = (
        read_table(spark, data_dir, ORDER_LINES)
        .groupBy(trunc("transaction_date", "month"))
        .count()
    )
    max_monthly_count = monthly_counts_df.agg(F.max("count")).first()[0] or 0
    return order_streams.start_order_book_stream(
        _replay_orders(spark, data_dir, job_dir),
        job_dir,
        orders_per_month=max_monthly_count,
    ).finish()


def stream_discount_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming order whose discount exceeds its tier's ceiling."""
    job_dir = output_dir or new_scratch_path(spark, "discount-alerts")
    star = Star.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        order_streams.start_discount_alerts_stream(
            _replay_orders(spark, data_dir, job_dir), star, job_dir
        ).finish()
    )


def stream_quarterly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain quarterly pricing KPIs per distributor tier, ignoring duplicate rows."""
    job_dir = output_dir or new_scratch_path(spark, "quarterly-kpis")
    ledger_df = _replay_ledger(
        spark, data_dir, job_dir, ledger_streams.QUARTERLY_INPUT_SCHEMA
    )
    return cast_decimals_to_double(
        ledger_streams.start_quarterly_kpis_stream(ledger_df, job_dir).finish()
    )


def stream_weekly_price_realization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly price metrics per family with a two-week grace period, reporting late sales separately."""
    job_dir = output_dir or new_scratch_path(spark, "weekly-prices")
    ledger_df = _replay_ledger(
        spark, data_dir, job_dir, ledger_streams.WEEKLY_INPUT_SCHEMA
    )
    return cast_decimals_to_double(
        ledger_streams.start_weekly_realization_stream(ledger_df, job_dir).finish()
    )


def stream_promotion_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each promotion's cumulative rebate spend and ROI by day."""
    job_dir = output_dir or new_scratch_path(spark, "promotion-spend")
    ledger_df = _replay_ledger(
        spark, data_dir, job_dir, ledger_streams.SPEND_INPUT_SCHEMA
    )
    return cast_decimals_to_double(
        ledger_streams.start_promotion_spend_stream(
            ledger_df, Star.from_parquet(spark, data_dir), job_dir
        ).finish()
    )


def stream_lapsed_distributors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silent_days: int = 90,
) -> DataFrame:
    """Detect distributors with no purchases for more than ``silent_days``, and record when they resume buying."""
    job_dir = output_dir or new_scratch_path(spark, "lapsed-distributors")
    ledger_df = _replay_ledger(
        spark, data_dir, job_dir, ledger_streams.ACTIVITY_INPUT_SCHEMA
    )
    return ledger_streams.start_lapsed_distributors_stream(
        ledger_df, job_dir, silent_days=silent_days
    ).finish()


def _replay_orders(spark: SparkSession, data_dir: str, job_dir: str) -> DataFrame:
    return replay(
        spark,
        table_path(data_dir, ORDER_LINES),
        ORDER_LINES.schema,
        f"{job_dir}/landing",
    )


def _replay_ledger(
    spark: SparkSession, data_dir: str, job_dir: str, schema: StructType
) -> DataFrame:
    return replay(spark, table_path(data_dir, LEDGER), schema, f"{job_dir}/landing")
