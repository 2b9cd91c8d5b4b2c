"""Single-pass pre-aggregation of the ledger, shared by multiple reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricefall.functions.measures import IS_REBATED, AGGREGATIONS
from pricefall.operators.periods import filter_sales_by_year
from pricefall.operators.tallies import measure_aggregates
from pricefall.sources.scratch import materialize

# The first key of each grain is aliased to ``transaction_date``.
_GRAINS = {
    "by_day": ("transaction_date", "family", "rebate_promo_id", "rebated"),
    "by_product": (
        "year_start",
        "product_id",
        "product_name",
        "family",
        "lens_type",
        "replacement",
    ),
    "by_distributor": (
        "year_start",
        "distributor_id",
        "distributor_name",
        "distributor_tier",
    ),
}


@dataclass(frozen=True)
class LedgerDigest:
    """Measures pre-aggregated at three grains, which reports with matching keys can read instead of the ledger.

    ``by_day`` separates rebated from non-rebated sales and feeds trend and campaign reports. ``by_product``
    and ``by_distributor`` are yearly aggregates dated 1 January.
    """

    by_day: DataFrame
    by_product: DataFrame
    by_distributor: DataFrame

    @classmethod
    def of(cls, ledger: DataFrame) -> LedgerDigest:
        """Scan the ledger once and materialize the aggregates in shared storage."""
        keyed = ledger.selectExpr(
            "*",
            "trunc(transaction_date, 'year') AS year_start",
            f"{IS_REBATED} AS rebated",
        )
        keys = dict.fromkeys(
            key for grain_keys in _GRAINS.values() for key in grain_keys
        )
        grain_label = expr(
            "CASE WHEN grouping(transaction_date) = 0 THEN 'by_day'"
            " WHEN grouping(product_id) = 0 THEN 'by_product' ELSE 'by_distributor' END AS grain"
        )
        grouped = keyed.groupingSets(list(_GRAINS.values()), *keys).agg(
            grain_label, *measure_aggregates(AGGREGATIONS)
        )
        materialized = materialize(grouped, ["grain"])
        return cls(
            **{
                name: materialized.where(f"grain = '{name}'").selectExpr(
                    f"{date_key} AS transaction_date", *other_keys, *AGGREGATIONS
                )
                for name, (date_key, *other_keys) in _GRAINS.items()
            }
        )

    @classmethod
    def unsummarized(cls, ledger: DataFrame) -> LedgerDigest:
        """Use the unaggregated ledger for every grain, which is cheaper when a job reads only a few columns of each."""
        return cls(ledger, ledger, ledger)

    def in_year(self, year: int) -> LedgerDigest:
        """Filter every grain to one calendar year."""
        return LedgerDigest(
            *(
                filter_sales_by_year(df, year)
                for df in (self.by_day, self.by_product, self.by_distributor)
            )
        )
