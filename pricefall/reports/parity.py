"""Price parity audit: check whether distributors in the same tier pay the same price for a product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    unix_date,
    when,
)

from pricefall.functions.exact import Number, as_ratio, ratio
from pricefall.operators.dedupe import (
    top_n_per_key,
    deduplicate_sales,
    materialize_deduplicated_sales,
)
from pricefall.operators.tallies import measure_aggregates
from pricefall.sources.scratch import materialize

_MARKET_KEYS = ["product_id", "distributor_tier"]
_MARKET_DAY_KEYS = [*_MARKET_KEYS, "transaction_date"]
_BUYER_DAY_KEYS = [*_MARKET_DAY_KEYS, "distributor_id"]
_SALE_COLUMNS = [*_BUYER_DAY_KEYS, "net_price_per_lens", "total_lenses"]
_SLICE = "_slice"

# Maximum ratio of a slice's row count to the mean row count per slice.
_MAX_SKEW = 2

# Sort key that ranks the best deal first: lowest price, then latest date, then smallest transaction ID.
_DEAL_STRUCT_SQL = "struct(net_price_per_lens AS price, -unix_date(transaction_date) AS age, transaction_id, distributor_id)"


def audit_price_parity(
    ledger: DataFrame, days: int, low: Number, high: Number
) -> DataFrame:
    """Return sales priced below ``low`` or above ``high`` times the peer mean, each with its cheapest peer sale.

    A sale's peers are sales of the same product to other distributors in the same tier, up to ``days`` earlier.
    Sales are deduplicated. To avoid a pairwise self-join, peer sums are computed as the market (product and tier)
    sums minus the buyer's own. The best peer deal is the market's best deal or, if that is the buyer's own, the
    best deal of any other buyer.
    """
    paid_sales = ledger.where("total_lenses > 0 AND net_price_per_lens > 0").dropna(
        subset=_BUYER_DAY_KEYS
    )
    num_slices = _choose_slice_count(paid_sales)
    sales = _repartition_by_slice(
        (
            paid_sales.select("transaction_id", *_SALE_COLUMNS)
            if num_slices
            else materialize_deduplicated_sales(paid_sales, *_SALE_COLUMNS)
        ),
        num_slices,
    )
    agg_exprs = measure_aggregates(["txn_count", "net_price_sum"])
    by_buyer_day = deduplicate_sales(sales, _SLICE, *_SALE_COLUMNS).groupBy(
        _SLICE, *_BUYER_DAY_KEYS
    )
    buyer_daily = materialize(
        by_buyer_day.agg(*agg_exprs, F.expr(f"min({_DEAL_STRUCT_SQL}) AS deal")).drop(
            _SLICE
        )
    )
    # If a buyer has only one sale in the window, its sums follow from that sale and can be left out of the join.
    buyer_sums = _with_rolling_sums(
        buyer_daily, [*_MARKET_KEYS, "distributor_id"], days, "own"
    ).where("own_sales > 1")
    peer_columns = {
        "peer_sales": F.expr("market_sales - coalesce(own_sales, 1)"),
        "peer_price_sum": F.expr(
            "market_price_sum - coalesce(own_price_sum, net_price_per_lens)"
        ),
        "best_price": F.expr(
            "if(distributor_id = leader, runner_up_price, leader_price)"
        ),
        "best_transaction_id": F.expr(
            "if(distributor_id = leader, runner_up_sale, leader_sale)"
        ),
    }
    price = as_ratio("net_price_per_lens")
    peer_price = ratio("peer_price_sum", "peer_sales")
    side = when(price < low * peer_price, "below").when(
        price > high * peer_price, "above"
    )
    flagged = (
        sales.join(
            _repartition_by_slice(buyer_sums, num_slices),
            [_SLICE, *_BUYER_DAY_KEYS],
            "left",
        )
        .join(
            _repartition_by_slice(
                _compute_rolling_market_stats(buyer_daily, days), num_slices
            ),
            [_SLICE, *_MARKET_DAY_KEYS],
        )
        .withColumns(peer_columns)
        .where(side.isNotNull())
    )
    return deduplicate_sales(flagged, *_SALE_COLUMNS, *peer_columns).select(
        "transaction_id",
        "transaction_date",
        "product_id",
        "distributor_id",
        "net_price_per_lens",
        "peer_sales",
        peer_price.value().alias("peer_price"),
        side.alias("side"),
        (col("total_lenses") * (price - peer_price).value()).alias("excess_paid"),
        "best_price",
        "best_transaction_id",
    )


def _choose_slice_count(sales: DataFrame) -> int | None:
    """Return the number of slices (hash partitions by market and day), or ``None`` if they would be skewed."""
    num_slices = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_sizes = sales.groupBy(_slice_id(num_slices)).count()
    (is_skewed,) = slice_sizes.agg(
        F.max("count") > _MAX_SKEW * F.sum("count") / num_slices
    ).first()
    return None if is_skewed else num_slices


def _slice_id(num_slices: int) -> Column:
    return pmod(F.hash(*_MARKET_DAY_KEYS), lit(num_slices))


def _repartition_by_slice(rows: DataFrame, num_slices: int | None) -> DataFrame:
    """Repartition by slice ID so that aggregations and joins within a slice need no further shuffle.

    If ``num_slices`` is ``None``, only add a constant slice ID. Spark then shuffles for each operation, which lets
    it use map-side aggregation or split a skewed partition.
    """
    if num_slices is None:
        return rows.withColumn(_SLICE, lit(0))
    return rows.withColumn(_SLICE, _slice_id(num_slices)).repartitionById(
        num_slices, _SLICE
    )


def _trailing_window(keys: list[str], days: int) -> WindowSpec:
    return (
        Window.partitionBy(keys)
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-days, 0)
    )


def _with_rolling_sums(
    daily_totals: DataFrame, keys: list[str], days: int, prefix: str
) -> DataFrame:
    agg_exprs = {
        f"{prefix}_sales": F.sum("txn_count"),
        f"{prefix}_price_sum": F.sum("net_price_sum"),
    }
    return daily_totals.withColumns(
        {
            name: expr.over(_trailing_window(keys, days))
            for name, expr in agg_exprs.items()
        }
    )


def _compute_rolling_market_stats(buyer_daily: DataFrame, days: int) -> DataFrame:
    """Compute rolling sums per market and day, with the best deal (``leader``) and the best of any other buyer."""
    agg_exprs = [F.sum(name).alias(name) for name in ("txn_count", "net_price_sum")]
    totals = buyer_daily.groupBy(_MARKET_DAY_KEYS).agg(*agg_exprs)
    top_two_deals = top_n_per_key(buyer_daily, _MARKET_DAY_KEYS, ["deal"], 2).select(
        *_MARKET_DAY_KEYS, "deal"
    )
    totals_and_deals = totals.unionByName(top_two_deals, allowMissingColumns=True)
    market_daily = totals_and_deals.groupBy(_MARKET_DAY_KEYS).agg(
        *agg_exprs, collect_list("deal").alias("deals")
    )
    ranked_deals = sort_array(
        flatten(collect_list("deals").over(_trailing_window(_MARKET_KEYS, days)))
    )
    runner_up_sql = "get(filter(ranked, deal -> deal.distributor_id != ranked[0].distributor_id), 0)"
    return (
        _with_rolling_sums(market_daily, _MARKET_KEYS, days, "market")
        .withColumn("ranked", ranked_deals)
        .withColumn("runner_up", F.expr(runner_up_sql))
        .selectExpr(
            *_MARKET_DAY_KEYS,
            "market_sales",
            "market_price_sum",
            "ranked[0].distributor_id AS leader",
            "ranked[0].price AS leader_price",
            "ranked[0].transaction_id AS leader_sale",
            "runner_up.price AS runner_up_price",
            "runner_up.transaction_id AS runner_up_sale",
        )
    )
