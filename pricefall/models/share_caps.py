"""Revenue targets that cap each distributor's market share."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pricefall import policy
from pricefall.functions.calendar import YEAR
from pricefall.operators.dedupe import top_n_per_key, deduplicate_sales
from pricefall.operators.joins import null_safe_join
from pricefall.operators.tallies import aggregate_measures
from pricefall.sources.scratch import materialize

_MARKET_KEYS = ["year", "region", "family"]


def cap_market_shares(
    ledger: DataFrame, cap_pct: float = policy.MAX_DISTRIBUTOR_SHARE
) -> DataFrame:
    """Cap distributor shares at ``cap_pct`` per year, region and family, and redistribute the excess pro rata.

    Redistribution can push other distributors over the cap, but a closed-form solution avoids iterating. All
    uncapped distributors get the same share points per dollar: the maximum of (100 - k * cap) / (revenue outside
    the top k) over the few possible counts k of capped distributors. If a market has too few distributors to
    satisfy the cap, all get equal targets.
    """
    distributor_sales = ledger.where("distributor_id IS NOT NULL")
    sales = deduplicate_sales(
        distributor_sales, YEAR, "region", "family", "distributor_id", "net_revenue"
    )
    distributor_revenue = materialize(
        aggregate_measures(
            sales, *_MARKET_KEYS, "distributor_id", only=["net_revenue"]
        ).where("net_revenue > 0")
    )
    min_distributors = ceil(100 / cap_pct)
    market_totals = distributor_revenue.groupBy(_MARKET_KEYS).agg(
        expr("count(*) AS members"), expr("sum(net_revenue) AS market_revenue")
    )
    preceding_revenue_sql = f"sum(net_revenue) OVER (PARTITION BY {', '.join(_MARKET_KEYS)} ORDER BY position) - net_revenue"
    top_distributors = top_n_per_key(
        distributor_revenue, _MARKET_KEYS, [desc("net_revenue")], min_distributors
    ).selectExpr(
        *_MARKET_KEYS,
        "position - 1 AS capped",
        f"{preceding_revenue_sql} AS capped_revenue",
    )
    markets = materialize(
        null_safe_join(top_distributors, market_totals, _MARKET_KEYS)
        .groupBy(*_MARKET_KEYS, "members", "market_revenue")
        .agg(
            expr(
                f"max((100 - capped * {cap_pct}D) / (market_revenue - capped_revenue)) AS points_per_dollar"
            )
        )
    )
    target_share_sql = f"if(members < {min_distributors}, 100 / members, least({cap_pct}D, net_revenue * points_per_dollar))"
    return null_safe_join(distributor_revenue, markets, _MARKET_KEYS).selectExpr(
        *_MARKET_KEYS,
        "distributor_id",
        "net_revenue",
        "100 * double(net_revenue) / market_revenue AS share_pct",
        f"{target_share_sql} AS target_share_pct",
        "target_share_pct * market_revenue / 100 AS target_revenue",
    )
