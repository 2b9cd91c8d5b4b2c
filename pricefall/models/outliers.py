"""Discount outlier detection using iterative sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.joins import null_safe_join
from pricefall.sources.scratch import materialize

_PEER_GROUP_KEYS = ["distributor_tier", "family"]
_ZERO = "CAST(0 AS decimal(38, 0))"


def find_discount_outliers(ledger: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Return sales whose discount is more than ``num_stddevs`` standard deviations from their tier and family mean.

    Extreme discounts inflate the standard deviation and mask milder outliers, so flagged sales are excluded
    and the test is repeated until it finds no more. Equal discounts get the same result, so all iterations
    can run on a histogram. Discounts have four decimal places, which limits each group to about 10,000 bins
    regardless of its row count.
    """
    sales = ledger.where("discount_pct IS NOT NULL").selectExpr(
        "transaction_id", *_PEER_GROUP_KEYS, "discount_pct"
    )
    # Histograms are small but slow to clip. A fixed partition count keeps Spark from coalescing them into one task.
    histograms = (
        deduplicate_sales(sales, *_PEER_GROUP_KEYS, "discount_pct")
        .groupBy(
            *_PEER_GROUP_KEYS, expr("CAST(discount_pct * 10000 AS decimal(12, 0)) AS x")
        )
        .agg(expr("count(*) AS sales"))
        .repartition(
            ledger.sparkSession.sparkContext.defaultParallelism, *_PEER_GROUP_KEYS
        )
        .groupBy(_PEER_GROUP_KEYS)
        .agg(expr("collect_list(struct(x, sales, 0 AS mark)) AS bins"))
    )
    outlier_bins = (
        histograms.selectExpr(
            *_PEER_GROUP_KEYS, f"inline({_sigma_clip_sql('bins', num_stddevs)})"
        )
        .where("mark != 0")
        .selectExpr(
            *_PEER_GROUP_KEYS,
            "CAST(x * 0.0001 AS decimal(12, 4)) AS discount_pct",
            "abs(mark) AS found_in_round",
            "if(mark > 0, 'high', 'low') AS side",
        )
    )
    return null_safe_join(
        sales, materialize(outlier_bins), [*_PEER_GROUP_KEYS, "discount_pct"]
    ).distinct()


def _sigma_clip_sql(bins_column: str, num_stddevs: int) -> str:
    """Build SQL that sigma-clips a histogram, setting each outlier bin's ``mark`` to the iteration that flagged it.

    ``mark`` is negative for bins below the mean. Given the count n, sum S and sum of squares Q of the remaining
    values, x is an outlier if (n x - S)^2 > num_stddevs^2 (n Q - S^2). All terms are integers, so the test is
    exact. Every iteration but the last removes at least one bin, so the bin count bounds the iteration count.
    """
    deviation_sql = "(rest.n * bin.x - rest.s)"
    is_outlier_sql = f"{deviation_sql} * {deviation_sql} > {num_stddevs**2} * (rest.n * rest.q - rest.s * rest.s)"
    mark_sql = f"if(bin.mark = 0 AND {is_outlier_sql}, test * int(sign({deviation_sql})), bin.mark)"
    iteration_sql = f"""
        aggregate(
            filter(state.bins, bin -> bin.mark = 0),
            struct({_ZERO} AS n, {_ZERO} AS s, {_ZERO} AS q),
            (rest, bin) -> struct(rest.n + bin.sales, rest.s + bin.sales * bin.x, rest.q + bin.sales * bin.x * bin.x),
            rest -> struct(
                transform(state.bins, bin -> struct(bin.x, bin.sales, {mark_sql} AS mark)) AS bins,
                exists(state.bins, bin -> bin.mark = 0 AND {is_outlier_sql}) AS found_more
            )
        )
    """
    return f"""
        aggregate(
            sequence(1, size({bins_column})),
            struct({bins_column} AS bins, true AS found_more),
            (state, test) -> if(NOT state.found_more, state, {iteration_sql}),
            state -> state.bins
        )
    """
