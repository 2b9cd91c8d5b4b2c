"""Exact arithmetic on money, prices and counts.

Pricing rules are sensitive to boundary values: a mean of 1.00005 must round up, and a price of exactly 1.03
times the benchmark is still at market. Doubles miss these ties, and Spark's decimal division introduces
intermediate rounding. :class:`Ratio` stores the numerator and denominator separately and defers the division.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DecimalType

Number = int | float | Decimal | Fraction

_ONE = "1BD"

# Enough decimal places to distinguish any two unequal fractions of 38-digit numbers.
_SORT_PLACES = 76


@dataclass(frozen=True)
class Ratio:
    """A fraction of two integer or decimal SQL expressions. Create one with :func:`ratio`.

    Supports arithmetic and comparisons with other ratios, column names and Python numbers. Any null operand
    or zero divisor makes the result null. Spark keeps six decimal places in high-precision products, so the
    combined scale of the factors in a numerator or denominator should not exceed six.
    """

    top: str
    bottom: str

    def __mul__(self, other: Operand) -> Ratio:
        other = as_ratio(other)
        return Ratio(
            _multiply_sql(self.top, other.top), _multiply_sql(self.bottom, other.bottom)
        )

    __rmul__ = __mul__

    def __truediv__(self, other: Operand) -> Ratio:
        other = as_ratio(other)
        return self * ratio(other.bottom, other.top)

    def __sub__(self, other: Operand) -> Ratio:
        other = as_ratio(other)
        difference = f"({_multiply_sql(self.top, other.bottom)} - {_multiply_sql(other.top, self.bottom)})"
        return Ratio(difference, _multiply_sql(self.bottom, other.bottom))

    def __rsub__(self, other: Operand) -> Ratio:
        return as_ratio(other) - self

    def __lt__(self, other: Operand) -> Column:
        return (self - other)._sign_is("<")

    def __le__(self, other: Operand) -> Column:
        return (self - other)._sign_is("<=")

    def __gt__(self, other: Operand) -> Column:
        return (self - other)._sign_is(">")

    def __ge__(self, other: Operand) -> Column:
        return (self - other)._sign_is(">=")

    def value(self) -> Column:
        """Return the quotient as a double."""
        return expr(f"double({self.top}) / double({self.bottom})")

    def rounded(self, places: int = 0, digitwise: bool = False) -> Column:
        """Return the quotient as a decimal, rounding ties away from zero (HALF_UP).

        Scaling a product of sums over trillions of sales can overflow the 38-digit precision limit.
        ``digitwise`` computes the same result by long division, which needs only one extra digit.
        """
        # Truncating to one extra decimal place does not change the rounded result.
        scale_factor = 10 ** (places + 1)
        truncated = f"({self.top} * {scale_factor}BD div {self.bottom})"
        if digitwise:
            truncated = f"({self.top} div {self.bottom})"
            remainder = self.top
            for _ in range(places + 1):
                remainder = f"({remainder} % {self.bottom} * 10BD)"
                truncated = f"({truncated} * 10 + {remainder} div {self.bottom})"
        return expr(f"round({truncated} * {1 / Decimal(scale_factor):f}BD, {places})")

    def sort_key(self) -> Column:
        """Return an exact sort key: an array of the integer part followed by the fractional digits.

        Keys tie if and only if the fractions are equal, and every element has the quotient's sign.
        Computing the digits is slow, so use this only on tables of modest size.
        """

        def build_state_sql(dividend: str, digits: str) -> str:
            return f"struct(CAST({dividend} % {self.bottom} AS decimal(38, 6)) AS rest, {digits} AS digits)"

        initial_state = build_state_sql(
            self.top, f"array({self.top} div {self.bottom})"
        )
        next_state = build_state_sql(
            "so_far.rest * 10BD",
            f"so_far.digits || array(so_far.rest * 10BD div {self.bottom})",
        )
        digits = expr(
            f"aggregate(sequence(1, {_SORT_PLACES}), {initial_state}, (so_far, place) -> {next_state}).digits"
        )
        return when(self.value().isNotNull(), digits)

    def _sign_is(self, operator: str) -> Column:
        return expr(f"signum({self.top}) * signum({self.bottom}) {operator} 0")


Operand = Ratio | str | Number


def ratio(numerator: str, denominator: str) -> Ratio:
    """Build the ratio ``numerator / denominator``, which is null when the denominator is zero."""
    return Ratio(f"({numerator})", f"nullif({denominator}, 0)")


def as_ratio(operand: Operand) -> Ratio:
    """Convert a column name, SQL expression or Python number to a :class:`Ratio`."""
    if isinstance(operand, Ratio):
        return operand
    if isinstance(operand, str):
        return Ratio(f"({operand})", _ONE)
    fraction = Fraction(str(operand))
    return Ratio(f"{fraction.numerator}BD", f"{fraction.denominator}BD")


def percent(fraction: Operand, places: int = 1) -> Column:
    """Convert a fraction to a rounded percentage."""
    return (100 * as_ratio(fraction)).rounded(places)


def percent_change(new: Operand, old: Operand) -> Ratio:
    """Return the percentage change, ``100 * (new - old) / old``."""
    return 100 * (as_ratio(new) / old - 1)


def truncate_to_dollars(amount: str) -> Column:
    """Truncate an amount toward zero to whole dollars."""
    return expr(f"bigint({amount})")


def money_sum(amount: str) -> str:
    """Return SQL for the exact sum of per-transaction amounts."""
    return _fixed_point_sum(amount, places=2)


def rate_sum(rate: str) -> str:
    """Return SQL for the exact sum of per-transaction prices or rates with four decimal places."""
    return _fixed_point_sum(rate, places=4)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for final output."""
    return df.selectExpr(
        *(
            (
                f"double(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def _fixed_point_sum(column: str, places: int) -> str:
    # Summing cents as longs is faster than Spark's high-precision decimal sum and supports up to 9e16 dollars.
    scale_factor = 10**places
    return (
        f"(sum(bigint(({column}) * {scale_factor})) * {1 / Decimal(scale_factor):f}BD)"
    )


def _multiply_sql(left: str, right: str) -> str:
    if _ONE in (left, right):
        return right if left == _ONE else left
    return f"({left} * {right})"
