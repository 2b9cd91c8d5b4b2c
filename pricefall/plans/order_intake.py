"""Validate the raw order feed and partition it into clean, quarantined and retired records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricefall.operators.orders import get_latest_orders, validate_orders
from pricefall.sources.parquet import save
from pricefall.sources.schemas import ORDER_LINES
from pricefall.sources.star import Star

_OUTCOME_SQL = """
    CASE
        WHEN status = 'valid' THEN 'clean'
        WHEN status IN ('superseded', 'cancelled') THEN 'retired'
        ELSE 'quarantine'
    END AS outcome
"""


def validate_revisions(
    order_lines: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Return each distinct order revision with its validation ``status`` and the number of ``copies`` received.

    Rows are deduplicated first, so each order's window contains only its distinct revisions.
    """
    revisions = (
        ORDER_LINES.require(order_lines)
        .groupBy(ORDER_LINES.columns)
        .agg(expr("count(*) AS copies"))
    )
    latest_revision = F.max("revision").over(Window.partitionBy("transaction_id"))
    validated = validate_orders(
        revisions.withColumn("newest", latest_revision), products, distributors
    )
    return validated.selectExpr(
        *ORDER_LINES.columns,
        "if(revision < newest, 'superseded', status) AS status",
        "copies",
    )


def validate_latest_orders(order_lines: DataFrame, star: Star) -> DataFrame:
    """Return the latest revision of each order with its validation ``status`` and the columns needed for pricing."""
    return validate_orders(
        get_latest_orders(ORDER_LINES.require(order_lines)),
        star.products,
        star.distributors,
    )


def write_orders_by_outcome(validated_orders: DataFrame, path: str) -> DataFrame:
    """Write validated orders to ``path`` in one pass, partitioned by outcome, and return the saved table.

    ``outcome=clean`` holds orders that can be priced, ``outcome=quarantine`` holds invalid orders with their
    original values and ``status``, and ``outcome=retired`` holds cancellations and superseded revisions.
    """
    return save(validated_orders.selectExpr("*", _OUTCOME_SQL), path, ["outcome"])
