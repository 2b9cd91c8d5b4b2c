"""Competitor price benchmarks by market segment (lens type and replacement schedule)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricefall.functions.exact import Operand, Ratio, ratio

SEGMENT_KEYS = ("lens_type", "replacement")

COMPETITOR_PRICE = ratio("competitor_price_sum", "competitor_count")


def compute_segment_benchmarks(competitors: DataFrame) -> DataFrame:
    """Sum and count the non-null competitor prices per segment, from which ``COMPETITOR_PRICE`` computes the mean."""
    return competitors.groupBy(*SEGMENT_KEYS).agg(
        expr("sum(est_wholesale_price) AS competitor_price_sum"),
        expr("count(est_wholesale_price) AS competitor_count"),
    )


def with_benchmark(df: DataFrame, competitors: DataFrame) -> DataFrame:
    """Join the benchmark columns that ``COMPETITOR_PRICE`` needs. It is null for unmatched segments."""
    return df.join(compute_segment_benchmarks(competitors), list(SEGMENT_KEYS), "left")


def competitor_gap(price: Ratio, benchmark: Operand = COMPETITOR_PRICE) -> Ratio:
    """Return how far a price is below the benchmark, as a percentage of the benchmark."""
    return 100 * (1 - price / benchmark)
