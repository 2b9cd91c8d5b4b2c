"""Redemption propensity model for sales attributed to a promotion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricefall import policy
from pricefall.functions.measures import IS_REBATED
from pricefall.operators.attribution import with_winning_promotion
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.sources.scratch import materialize

# No feature depends on the redemption outcome, which avoids target leakage. Order size is bucketed in log2
# steps of 0.5, so that any number of sales aggregates to a few thousand weighted rows.
_FEATURES = {
    "campaign_type": "promo_type",
    "buyer_tier": "distributor_tier",
    "schedule": "replacement",
    "is_return": "quantity_boxes <= 0",
    "log_boxes": "round(2 * log2(greatest(quantity_boxes, 1))) / 2",
    "log_small_order": "least(round(2 * log2(greatest(quantity_boxes, 1))) / 2, 3)",
    "log_reward": "log1p(greatest(double(reward_amount), 0))",
}
INPUT_COLUMNS = (
    "promo_type",
    "reward_amount",
    "distributor_tier",
    "replacement",
    "quantity_boxes",
)


def promoted_sales(
    ledger: DataFrame, promotions: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated sales attributed to a promotion, with that promotion and a ``redeemed`` flag."""
    attributed_sales = with_winning_promotion(ledger, promotions, "inner")
    return deduplicate_sales(
        attributed_sales,
        "promo_id",
        *INPUT_COLUMNS,
        f"{IS_REBATED} AS redeemed",
        *columns,
    )


@dataclass(frozen=True)
class RedemptionModel:
    """A logistic regression on hashed features, so that nulls and unseen categories need no special handling."""

    fitted: PipelineModel

    @classmethod
    def fit(cls, sales: DataFrame) -> RedemptionModel:
        """Fit the model on the output of :func:`promoted_sales`."""
        weighted_examples = (
            _with_features(sales)
            .groupBy(*_FEATURES, expr("double(redeemed) AS label"))
            .count()
        )
        # One pseudo-observation at the default rate keeps the fit defined for empty or single-class training data.
        default_rate = policy.DEFAULT_REDEMPTION_RATE
        prior = sales.sparkSession.sql(
            f"VALUES (1D, {default_rate}D), (0D, {1 - default_rate}D) AS prior(label, count)"
        )
        stages = [
            FeatureHasher(
                inputCols=list(_FEATURES), outputCol="features", numFeatures=1024
            ),
            LogisticRegression(
                weightCol="count",
                regParam=1e-3,
                maxIter=40,
                tol=1e-5,
                probabilityCol="chances",
            ),
        ]
        training_data = weighted_examples.unionByName(
            prior, allowMissingColumns=True
        ).hint("rebalance")
        return cls(Pipeline(stages=stages).fit(materialize(training_data)))

    @classmethod
    def load(cls, path: str) -> RedemptionModel:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.fitted.write().overwrite().save(path)

    def score(self, sales: DataFrame) -> DataFrame:
        """Add the redemption ``probability`` and ``expected_rebate``. ``sales`` must contain ``INPUT_COLUMNS``."""
        scored = self.fitted.transform(_with_features(sales))
        predictions = scored.select(
            *sales.columns, vector_to_array(col("chances"))[1].alias("probability")
        )
        return predictions.selectExpr(
            "*", "probability * reward_amount AS expected_rebate"
        )


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in _FEATURES.items())
    )
