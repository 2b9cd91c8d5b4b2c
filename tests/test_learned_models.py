"""Test the ML models on held-out sales."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pricefall import Star, catalog
from pricefall.models import queries
from pricefall.models.forecast import forecast_family_demand
from pricefall.models.optimizer import (
    ChangeLimits,
    optimize_list_prices,
    optimize_rewards,
)
from pricefall.models.redemption import RedemptionModel, promoted_sales
from pricefall.models.segments import cluster_distributors
from pricefall.models.usual_discount import DiscountModel, get_valid_discount_sales
from pricefall.operators.periods import filter_sales_by_year
from pricefall.sources import schemas
from tests.support.compare import assert_same_table, run_sql
from tests.support.example import write_example
from tests.support.tables import create_dataframe, collect_as_map, sale


@pytest.mark.parametrize(
    ("query", "known_columns", "plausible"),
    [
        (
            queries.redemption_propensity,
            "promoted_sales",
            "probability BETWEEN 0 AND 1 AND expected_rebate >= 0",
        ),
        (
            queries.expected_discount_model,
            "tier_baselines",
            "expected_discount BETWEEN 0 AND 1",
        ),
        (
            queries.family_demand_forecast,
            "monthly_volumes",
            "forecast_lenses BETWEEN 0 AND 1e12",
        ),
        (queries.distributor_segments, "buying_profiles", "segment BETWEEN 1 AND 4"),
    ],
    ids=["redemption", "discount", "forecast", "segments"],
)
def test_every_row_has_prediction_in_valid_range(
    spark, data_dir, query, known_columns, plausible
):
    result_df = query(spark, data_dir)
    expected = run_sql(catalog.get_reference_sql(query, known_columns), data_dir)
    assert_same_table(
        result_df.where(plausible).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_redemption_model_meets_auc_and_calibration_thresholds(spark, request, folder):
    scored_pdf = (
        queries.redemption_propensity(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    positive_count = scored_pdf.redeemed.sum()
    negative_count = (~scored_pdf.redeemed).sum()
    roc_auc = (
        scored_pdf.probability.rank()[scored_pdf.redeemed].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert roc_auc >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.redeemed.mean(), abs=0.05
    )


def test_saved_redemption_model_reproduces_scores_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.redemption_propensity(spark, sample_dir, str(tmp_path))
    star = Star.from_parquet(spark, sample_dir)
    unlabeled_df = filter_sales_by_year(star.ledger, 2025).withColumns(
        {"rebate_amount": lit(0), "rebate_promo_id": lit(None)}
    )
    rescored_df = RedemptionModel.load(f"{tmp_path}/redemption_model").score(
        promoted_sales(unlabeled_df, star.promotions)
    )
    assert collect_as_map(
        rescored_df, "transaction_id", "probability"
    ) == collect_as_map(scored_df, "transaction_id", "probability")


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_example(
        tmp_path, fact_transactions=[sale(1, "2025-08-01", distributor_tier=None)]
    )
    (redemption_row,) = queries.redemption_propensity(spark, data_dir).collect()
    assert (
        redemption_row.probability,
        redemption_row.expected_rebate,
    ) == pytest.approx((0.3, 30))
    (discount_row,) = queries.expected_discount_model(spark, data_dir).collect()
    assert (discount_row.tier_baseline, discount_row.expected_discount) == (None, 0)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_discount_model_outperforms_tier_mean_baseline(spark, request, folder):
    scored_df = queries.expected_discount_model(spark, request.getfixturevalue(folder))
    relative_mae_df = scored_df.selectExpr(
        "avg(abs(excess_discount)) / avg(abs(discount_pct - tier_baseline))"
    )
    assert relative_mae_df.first()[0] <= 0.85


def test_saved_discount_model_scores_unseen_distributors(spark, tmp_path):
    training_sales = [
        sale(
            n, "2024-03-01", distributor_id=f"D{n % 2}", discount_pct=f"0.1{n % 2 * 4}"
        )
        for n in range(6)
    ]
    queries.expected_discount_model(
        spark,
        write_example(tmp_path / "in", fact_transactions=training_sales),
        str(tmp_path),
    )
    test_df = create_dataframe(
        spark,
        schemas.LEDGER,
        [sale("known"), sale("new", distributor_id="D9", distributor_tier="Tier 9")],
    )
    scored_df = DiscountModel(spark, f"{tmp_path}/discount_model").score(
        get_valid_discount_sales(test_df)
    )
    assert collect_as_map(
        scored_df, "transaction_id", "expected_discount"
    ) == pytest.approx({"known": 0.13, "new": 0.12})


def test_forecast_outperforms_flat_baseline(spark, large_dir):
    forecast_df = queries.family_demand_forecast(spark, large_dir)
    relative_mae_df = forecast_df.selectExpr(
        "sum(abs(forecast_lenses - actual_lenses)) / sum(abs(baseline_lenses - actual_lenses))"
    )
    assert relative_mae_df.first()[0] <= 0.8


def test_forecast_has_no_lookahead_bias(spark, sample_dir):
    ledger_df = Star.from_parquet(spark, sample_dir).ledger
    with_future_df, without_future_df = (
        forecast_family_demand(df, 2025)
        for df in (ledger_df, filter_sales_by_year(ledger_df, 2000, 2024))
    )
    assert_same_table(
        with_future_df.drop("actual_lenses").toArrow(),
        without_future_df.drop("actual_lenses").toArrow(),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segments_are_compact_and_match_nearest_centroid(spark, request, folder):
    segments_pdf = (
        queries.distributor_segments(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    features = segments_pdf[["daily_share", "sphere_share", "avg_discount"]].assign(
        activity=np.log(segments_pdf.txn_count)
    )
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment - 1
    ]
    assert list(centroids.activity.sort_values(ascending=False).index) == [1, 2, 3, 4]
    assert assigned_distances.sum() <= 0.65 * (z_scores**2).to_numpy().sum()
    assert (assigned_distances == squared_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize(
    ("sales_per_buyer", "segments"),
    [([1], [1]), ([2, 2], [1, 1]), ([1, 9, 1], [2, 1, 2])],
)
def test_clustering_handles_fewer_distinct_profiles_than_segments(
    spark, sales_per_buyer, segments
):
    sales = [
        sale((n, m), distributor_id=f"D{n}")
        for n, count in enumerate(sales_per_buyer)
        for m in range(count)
    ]
    segments_df = cluster_distributors(create_dataframe(spark, schemas.LEDGER, sales))
    assert [row.segment for row in sorted(segments_df.collect())] == segments


def test_optimizer_raises_prices_to_market_or_cuts_them_for_elastic_demand(spark):
    products = [
        ("near rivals", "A", "Steady", "Sphere", "Daily", 1, "0.40"),
        ("no rivals", "B", "Steady", "Toric", "Daily", 1, "0.40"),
        ("elastic", "C", "Fickle", "Toric", "Daily", 1, "0.40"),
        # At an elasticity of -4, the optimal price is 4/3 of the cost.
        ("dear to make", "E", "Fickle", "Toric", "Daily", 1, "0.765"),
        ("cost unknown", "D", "Steady", "Toric", "Daily", 1, None),
    ]
    proposals_df = optimize_list_prices(
        create_dataframe(
            spark,
            schemas.LEDGER,
            [
                sale(product_id, product_id=product_id, discount_pct=0)
                for product_id, *_ in products
            ],
        ),
        create_dataframe(spark, schemas.PRODUCTS, products),
        create_dataframe(
            spark, schemas.COMPETITORS, [("Rival", None, "Sphere", "Daily", "0.995")]
        ),
        spark.sql(
            "VALUES ('Steady', 1e9, -0.5D), ('Fickle', 1e9, -4D) AS t(family, observations, elasticity)"
        ),
    )
    assert set(
        proposals_df.select("subject_id", "change_pct", "limited_by").collect()
    ) == {
        ("near rivals", 2, "market price"),
        ("no rivals", 5, "largest rise"),
        ("elastic", -5, "largest cut"),
        ("dear to make", 2, "nothing"),
        ("cost unknown", 0, "unknown cost"),
    }
    assert collect_as_map(proposals_df, "subject_id", "gain")[
        "no rivals"
    ] == pytest.approx(90 * (0.65 / 1.05**0.5 - 0.6), abs=0.01)


def test_optimal_reward_maximizes_margin_after_rebates(spark):
    # Ten sales earn $450 of margin, 40% of it attributable to a $10 reward. A reward r is redeemed with
    # probability r / 20, so the margin after rebates is 270 + 18 r - r * r / 2, which peaks at r = 18.
    sales_df = create_dataframe(spark, schemas.LEDGER, [sale(i) for i in range(10)])
    promotions_df = create_dataframe(
        spark,
        schemas.PROMOTIONS,
        [("M", "Spring", ["Alpha"], None, 10, "2025-01-01", "2025-06-30", 1)],
    )
    stub_model = SimpleNamespace(
        score=lambda df: df.withColumn("probability", col("reward_amount") / 20)
    )
    lift_df = spark.sql(
        "VALUES ('M', 40D, 100D) AS t(promo_id, incremental_revenue, promoted_during)"
    )

    def get_optimal_reward(limits):
        proposals_df = optimize_rewards(
            sales_df, promotions_df, stub_model, lift_df, limits
        )
        return proposals_df.select(
            "proposed_value", "current_margin", "expected_margin", "limited_by"
        ).first()

    assert get_optimal_reward(ChangeLimits(cut=50, rise=100)) == (
        18,
        400,
        432,
        "nothing",
    )
    assert get_optimal_reward(ChangeLimits(cut=50, rise=20)) == (
        12,
        400,
        414,
        "largest rise",
    )


def test_plan_covers_all_listed_products_with_sales_and_respects_limits(
    spark, sample_dir
):
    star = Star.from_parquet(spark, sample_dir)
    sold_products_df = star.products.join(
        filter_sales_by_year(star.ledger, 2025), "product_id", "left_semi"
    )
    plan = queries.optimize_prices_and_rewards(
        spark, sample_dir, price_cut_pct=2, price_rise_pct=9
    ).toPandas()
    prices = plan[plan.lever == "price"]
    assert sorted(prices.subject_id) == sorted(
        row.product_id for row in sold_products_df.collect()
    )
    assert (prices.change_pct.min(), prices.change_pct.max()) == (-2, 9)
    assert set(plan.lever) == {"price", "reward"} and plan.subject_id.is_unique
    assert (
        plan.notna()
        .all(axis=1)
        .equals(~plan.limited_by.isin(["unknown cost", "no net sales"]))
    )
    assert (
        plan.gain.is_monotonic_decreasing
        and plan.gain.min() >= 0
        and plan.gain.sum() > 0
    )
    assert plan.proposed_value.to_numpy() == pytest.approx(
        plan.current_value * (1 + plan.change_pct / 100), abs=0.01
    )
