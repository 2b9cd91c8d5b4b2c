"""Additive model of the expected discount for a sale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr
from pyspark.sql.types import DoubleType

from pricefall.functions.measures import MEAN_DISCOUNT
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.joins import null_safe_join
from pricefall.operators.tallies import measure_aggregates
from pricefall.sources.parquet import read_folder, save
from pricefall.sources.schemas import TEXT, columns
from pricefall.sources.scratch import materialize

# Features that explain a sale's deviation from its tier's mean discount.
_FACTORS = ("distributor_id", "calendar_month")

# Sample size at which an effect is shrunk by half, so one outlier cannot dominate a new distributor's estimate.
_SHRINKAGE_PRIOR_WEIGHT = 3

_EFFECT_SCHEMA = columns(level=TEXT, effect=DoubleType(), factor=TEXT)


def get_valid_discount_sales(ledger: DataFrame) -> DataFrame:
    """Return deduplicated sales with a discount in [0, 1), excluding free goods, which are not pricing decisions."""
    valid_sales = ledger.where("discount_pct >= 0 AND discount_pct < 1")
    month_sql = "monthname(transaction_date) AS calendar_month"
    return deduplicate_sales(
        valid_sales, "distributor_tier", "distributor_id", month_sql, "discount_pct"
    )


@dataclass(frozen=True)
class DiscountModel:
    """Predicts a discount as the tier mean plus a distributor effect and a calendar month effect.

    There is one effect per distributor, so the model is stored as a table at ``path`` and scored with joins.
    """

    spark: SparkSession
    path: str

    def fit(self, sales: DataFrame) -> None:
        """Fit on the output of :func:`get_valid_discount_sales` in one pass, overwriting any existing model."""
        tier_col = "distributor_tier"
        factor_cases = " ".join(
            f"WHEN grouping({name}) = 0 THEN '{name}'" for name in (*_FACTORS, tier_col)
        )
        grouped = sales.groupingSets(
            [[], [tier_col], *([tier_col, name] for name in _FACTORS)],
            tier_col,
            *_FACTORS,
        ).agg(
            expr(f"CASE {factor_cases} ELSE 'overall' END AS factor"),
            *measure_aggregates(["discount_sum", "discount_count"]),
        )
        stats = materialize(
            grouped.withColumn("mean", MEAN_DISCOUNT.value()), ["factor"]
        )
        means = stats.where(~col("factor").isin(*_FACTORS)).selectExpr(
            f"{tier_col} AS level", "mean AS effect", "factor"
        )
        tier_means = stats.where(f"factor = '{tier_col}'").selectExpr(
            tier_col, "mean AS tier_mean"
        )
        deviation_sql = f"sum(discount_count * (mean - tier_mean)) / (sum(discount_count) + {_SHRINKAGE_PRIOR_WEIGHT})"
        deviations = (
            null_safe_join(
                stats.where(col("factor").isin(*_FACTORS)), tier_means, [tier_col]
            )
            .groupBy(coalesce(*_FACTORS).alias("level"), "factor")
            .agg(expr(f"{deviation_sql} AS effect"))
        )
        save(means.unionByName(deviations), self.path, ["factor"])

    def score(self, sales: DataFrame) -> DataFrame:
        """Return each sale's ``tier_baseline``, ``expected_discount`` and ``excess_discount`` (actual minus expected).

        Unseen tiers fall back to the overall mean, and unseen distributors get an effect of zero.
        """
        model = read_folder(self.spark, self.path, _EFFECT_SCHEMA)
        for name in ("distributor_tier", *_FACTORS):
            effects = model.where(f"factor = '{name}'").selectExpr(
                f"level AS {name}", f"effect AS {name}_effect"
            )
            # Broadcast the tier and month effects: shuffling on these low-cardinality keys would limit parallelism.
            sales = null_safe_join(
                sales,
                effects if name == "distributor_id" else broadcast(effects),
                [name],
                "left",
            )
        overall_mean = model.where("factor = 'overall'").select("effect").scalar()
        effects_sql = " + ".join(f"coalesce({name}_effect, 0)" for name in _FACTORS)
        return sales.withColumn(
            "tier_baseline", coalesce("distributor_tier_effect", overall_mean)
        ).selectExpr(
            "transaction_id",
            "discount_pct",
            "tier_baseline",
            f"least(greatest(tier_baseline + {effects_sql}, 0), 1) AS expected_discount",
            "discount_pct - expected_discount AS excess_discount",
        )
