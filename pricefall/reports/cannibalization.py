"""Cannibalization: volume that shifts to other products after a price increase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    trunc,
    when,
    zeroifnull,
)

from pricefall.functions.exact import as_ratio, percent_change, ratio
from pricefall.operators.benchmarks import SEGMENT_KEYS
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.periods import get_ledger_period
from pricefall.operators.tallies import with_prior_period
from pricefall.sources.scratch import materialize

_MONTH_NUMBER = "12 * year(month_start) + month(month_start)"


def price_change_cannibalization(
    ledger: DataFrame,
    products: DataFrame,
    min_increase_pct: float = 1,
    window_months: int = 3,
) -> DataFrame:
    """Estimate the volume shifted to segment peers by each monthly list price increase. Sales are deduplicated.

    The ``window_months`` starting with the increase are compared with the same number before it, using all other
    segments as the control group. Only volume both lost by the product and gained by its peers counts as moved.
    After the initial aggregation, all steps operate on one row per product and month.
    """
    monthly_sales = materialize(_aggregate_monthly_sales(ledger, products))
    market_volumes = _with_window_volumes(
        monthly_sales.groupBy("month_start").agg(F.sum("lenses").alias("lenses")),
        window_months,
        "market",
    )
    volumes = _with_window_volumes(
        _with_window_volumes(monthly_sales, window_months, "own", "product_id"),
        window_months,
        "segment",
        *SEGMENT_KEYS,
    )
    price_change_pct = percent_change(
        ratio("list_value", "lenses"), ratio("prior_list_value", "prior_lenses")
    )
    first_month, last_month = (
        trunc(lit(bound).cast("date"), "month") for bound in get_ledger_period(ledger)
    )
    price_increases = (
        with_prior_period(
            volumes, ["product_id"], _MONTH_NUMBER, "list_value", "lenses"
        )
        .where(price_change_pct >= min_increase_pct)
        .where(
            col("month_start").between(
                add_months(first_month, window_months),
                add_months(last_month, 1 - window_months),
            )
        )
        .join(market_volumes.drop("lenses"), "month_start")
        .select(
            "product_id",
            "month_start",
            *SEGMENT_KEYS,
            price_change_pct.value().alias("price_change_pct"),
            "own_before",
            "own_after",
            *(
                expr(f"segment_{period} - own_{period} AS peer_{period}")
                for period in ("before", "after")
            ),
            *(
                expr(f"market_{period} - segment_{period} AS control_{period}")
                for period in ("before", "after")
            ),
        )
    )
    control_trend = (
        as_ratio("CAST(control_after AS decimal(19))")
        / "CAST(control_before AS decimal(19))"
    )
    lost_volume = (control_trend * "own_before" - "own_after").value()
    gained_volume = ("peer_after" - control_trend * "peer_before").value()
    return price_increases.withColumns(
        {
            "lost_lenses": lost_volume,
            "gained_lenses": gained_volume,
            "moved_lenses": when(
                lost_volume.isNotNull(),
                greatest(least(lost_volume, gained_volume), lit(0)),
            ),
            "peers_raised": count("*").over(
                Window.partitionBy(*SEGMENT_KEYS, "month_start")
            )
            - 1,
        }
    )


def _aggregate_monthly_sales(ledger: DataFrame, products: DataFrame) -> DataFrame:
    valid_sales = ledger.where("total_lenses > 0 AND list_price_per_lens > 0")
    month_start_sql = "trunc(transaction_date, 'month') AS month_start"
    return (
        deduplicate_sales(
            valid_sales,
            "product_id",
            month_start_sql,
            "total_lenses",
            "list_price_per_lens",
        )
        .groupBy("product_id", "month_start")
        .agg(
            expr("sum(total_lenses) AS lenses"),
            expr("sum(total_lenses * list_price_per_lens) AS list_value"),
        )
        .join(products.select("product_id", *SEGMENT_KEYS).dropna(), "product_id")
    )


def _with_window_volumes(
    monthly_sales: DataFrame, window_months: int, prefix: str, *keys: str
) -> DataFrame:
    """Add lens totals by ``keys`` for the ``window_months`` before each row's month, and for those starting with it."""
    month_window = Window.partitionBy(*keys).orderBy(expr(_MONTH_NUMBER))
    frames = {
        "before": month_window.rangeBetween(-window_months, -1),
        "after": month_window.rangeBetween(0, window_months - 1),
    }
    return monthly_sales.withColumns(
        {
            f"{prefix}_{period}": zeroifnull(F.sum("lenses").over(frame))
            for period, frame in frames.items()
        }
    )
