"""Filter sales and split date ranges by calendar period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, month, year

# Inclusive start and end dates; both are None for an empty ledger.
Period = tuple[date | None, date | None]

# Partition columns of a stored ledger, derived from the sale date. The ledger's own ``month`` column is unchanged.
SALE_PARTITION_COLUMNS = ("sale_year", "sale_month")


def with_sale_period(sales: DataFrame) -> DataFrame:
    """Add the ``sale_year`` and ``sale_month`` partition columns."""
    return sales.withColumns(
        {"sale_year": year("transaction_date"), "sale_month": month("transaction_date")}
    )


def filter_sales_by_year(
    ledger: DataFrame, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Filter sales to a year or an inclusive range of years, allowing partition pruning and row group skipping."""
    last_year = last_year or first_year
    if "sale_year" in ledger.columns:
        ledger = ledger.where(col("sale_year").between(first_year, last_year))
    return ledger.where(
        col("transaction_date").between(date(first_year, 1, 1), date(last_year, 12, 31))
    )


def get_ledger_period(ledger: DataFrame) -> Period:
    """Return the earliest and latest ``transaction_date``."""
    return tuple(
        ledger.selectExpr("min(transaction_date)", "max(transaction_date)").first()
    )


def split_by_year(date_ranges: DataFrame, period: Period) -> DataFrame:
    """Split each ``start_date`` to ``end_date`` range into one row per ``year``, from ``first_day`` to ``last_day``.

    Ranges are clipped to ``period`` so that an open-ended range does not explode into thousands of rows.
    """
    period_start, period_end = (lit(day).cast("date") for day in period)
    clipped = date_ranges.withColumns(
        {
            "first_day": greatest("start_date", period_start),
            "last_day": least("end_date", period_end),
        }
    )
    return (
        clipped.where(period_start.isNotNull() & expr("first_day <= last_day"))
        .withColumn("year", expr("explode(sequence(year(first_day), year(last_day)))"))
        .withColumns(
            {
                "first_day": expr("greatest(first_day, make_date(year, 1, 1))"),
                "last_day": expr("least(last_day, make_date(year, 12, 31))"),
            }
        )
    )
