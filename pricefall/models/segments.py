"""Distributor segmentation by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from pricefall.functions.measures import MEAN_DISCOUNT
from pricefall.operators.dedupe import deduplicate_sales
from pricefall.operators.tallies import measure_aggregates
from pricefall.sources.scratch import materialize

_FEATURES = ("ln(txn_count)", "daily_share", "sphere_share", "avg_discount")


def buying_profiles(ledger: DataFrame) -> DataFrame:
    """Compute each distributor's transaction count, shares of daily and spherical lens orders, and mean discount."""
    sales = deduplicate_sales(
        ledger.where("distributor_id IS NOT NULL"),
        "distributor_id",
        "replacement <=> 'Daily' AS is_daily",
        "lens_type <=> 'Sphere' AS is_sphere",
        "discount_pct",
    )
    distributor_stats = sales.groupBy("distributor_id").agg(
        *measure_aggregates(["txn_count", "discount_sum", "discount_count"]),
        expr("count_if(is_daily) / count(*) AS daily_share"),
        expr("count_if(is_sphere) / count(*) AS sphere_share"),
    )
    mean_discount = coalesce(MEAN_DISCOUNT.value(), lit(0.0)).alias("avg_discount")
    return distributor_stats.select(
        "distributor_id", "txn_count", "daily_share", "sphere_share", mean_discount
    )


def cluster_distributors(
    ledger: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` to the buying profiles using k-means on standardised features. Segment 1 buys most often."""
    profiles = materialize(buying_profiles(ledger))
    feature_stats = profiles.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    z_scores = {
        f"score_{index}": expr(f"({feature} - {mean}D) / {stddev}D")
        for index, (feature, (mean, stddev)) in enumerate(zip(_FEATURES, feature_stats))
        if stddev and stddev > 1e-12
    }
    if not z_scores:
        return profiles.withColumn("segment", lit(1))
    feature_vectors = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(profiles.withColumns(z_scores))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(feature_vectors)
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
    )
    segment_sql = f"int(array_position(array({', '.join(map(str, clusters_by_activity))}), prediction)) AS segment"
    return model.transform(feature_vectors).selectExpr(*profiles.columns, segment_sql)
