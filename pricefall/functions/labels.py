"""Display formatting for periods, product names, document IDs and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    expr,
    lit,
    nullif,
    when,
)

from pricefall import policy

NOT_AVAILABLE = "N/A"


def format_month(month: str) -> Column:
    """Format a month number as ``Jan`` to ``Dec``."""
    return expr(f"monthname(make_date(2000, {month}, 1))")


def quarter_label(quarter: str) -> Column:
    """Format a quarter number as ``Q1`` to ``Q4``."""
    return expr(f"concat('Q', {quarter})")


def format_month_year(date_col: str) -> Column:
    """Format a date as month and year, e.g. ``Apr 2026``."""
    return date_format(date_col, "MMM yyyy")


def format_product_label(base_type: str = policy.BASE_LENS_TYPE) -> Column:
    """Concatenate the product family and lens type, omitting nulls and the base lens type."""
    return concat_ws(" ", "family", nullif("lens_type", lit(base_type)))


def document_id(number: str, prefix: str = "TXN-", min_digits: int = 6) -> Column:
    """Build an ID from a prefix and a number, zero-padded to ``min_digits`` and never truncated."""
    return concat(
        lit(prefix),
        expr(f"lpad({number}, greatest({min_digits}, length({number})), '0')"),
    )


def format_signed_percent(rounded_pct: Column) -> Column:
    """Format a rounded decimal like ``+5.9%`` or ``-12%``. Zero gets a plus sign and null becomes ``N/A``."""
    sign = when(rounded_pct >= 0, "+").otherwise("")
    return coalesce(
        concat(sign, rounded_pct.cast("string"), lit("%")), lit(NOT_AVAILABLE)
    )


def format_millions(amount: str) -> Column:
    """Format a dollar amount in millions, e.g. ``$1204.5M``."""
    return expr(f"concat('$', round(({amount}) * 0.000001BD, 1), 'M')")


def short_dollars(amount: str) -> Column:
    """Abbreviate a dollar amount by magnitude, e.g. ``$1.2M``, ``$70K`` or ``$850``."""
    return (
        when(expr(f"abs({amount}) >= 999500"), format_millions(amount))
        .when(
            expr(f"abs({amount}) >= 999.5"),
            expr(f"concat('$', bigint(round(({amount}) / 1000)), 'K')"),
        )
        .otherwise(
            expr(f"coalesce(concat('$', bigint(round({amount}))), '{NOT_AVAILABLE}')")
        )
    )
