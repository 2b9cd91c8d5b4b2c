"""Tests for exact arithmetic, rating thresholds and label formatting."""

from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import floor
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from pricefall.functions import labels, ratings
from pricefall.functions.exact import (
    as_ratio,
    money_sum,
    percent_change,
    ratio,
    truncate_to_dollars,
)
from pricefall.sources.schemas import LONG, MONEY, Table, columns
from tests.support.tables import create_dataframe

PAIRS = Table("pairs", columns(a=MONEY, b=LONG))


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).select(*expressions).first())


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(floor(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return magnitude if value >= 0 else -magnitude


@pytest.mark.parametrize("digitwise", [False, True])
@pytest.mark.parametrize("places", [0, 1, 4])
def test_rounding_matches_python_fractions(spark, places, digitwise):
    rng = Random(places)
    amounts = [
        Decimal(rng.randint(-(10**digits), 10**digits)) / 100
        for digits in (2, 4, 13)
        for _ in range(300)
    ]
    pairs = [
        (amount, rng.choice([-200, -8, 1, 2, 3, 7, 40, 200, 10**15 + 1]))
        for amount in amounts
    ]
    quotients_df = create_dataframe(spark, PAIRS, pairs).select(
        "a", "b", ratio("a", "b").rounded(places, digitwise)
    )
    for a, b, rounded in quotients_df.collect():
        assert rounded == round_half_away_from_zero(Fraction(a) / b, places)


def test_sort_key_orders_nearly_equal_fractions_exactly(spark):
    large = 10**15
    pairs = list(
        product(
            (0, 1, -1, 2, "0.01", large, large + 1, -large),
            (1, -3, 3, 6, large + 1, large + 2),
        )
    )
    rows = (
        create_dataframe(spark, PAIRS, pairs)
        .select("a", "b", ratio("a", "b").sort_key())
        .collect()
    )
    for (a, b, key), (c, d, other_key) in product(rows, repeat=2):
        assert (key < other_key) == (Fraction(a) / b < Fraction(c) / d)


def test_avoids_double_rounding_just_below_half(evaluate):
    almost_half = ratio("CAST(1234499999999.99 AS decimal(38, 2))", "10000000000000BD")
    assert evaluate(almost_half.rounded(4)) == [Decimal("0.1234")]


def test_comparisons_handle_boundaries_and_negative_divisors(evaluate):
    price = as_ratio("1.133")
    limit = as_ratio("1.10") * Decimal("1.03")
    assert evaluate(price > limit, price >= limit, price < limit, price <= limit) == [
        False,
        True,
        False,
        True,
    ]
    assert evaluate(ratio("1", "-2") < 0, ratio("-3", "-2") > 1) == [True, True]


def test_division_by_zero_propagates_null(evaluate):
    undefined = ratio("1", "0")
    results = [
        undefined.value(),
        undefined.rounded(2),
        undefined > 0,
        (as_ratio(1) / undefined).value(),
    ]
    assert (
        evaluate(*results, percent_change(5, 0).value(), undefined.sort_key())
        == [None] * 6
    )


def test_money_sums_are_exact(spark):
    amounts = [Decimal("0.10")] * 1000 + [
        Decimal("90071992547409.93"),
        Decimal("-90071992547409.92"),
        Decimal("1.15"),
    ]
    df = create_dataframe(spark, PAIRS, [(amount, 1) for amount in [*amounts, None]])
    assert df.selectExpr(money_sum("a")).first()[0] == sum(amounts)


def test_dollars_are_truncated_toward_zero(evaluate):
    assert evaluate(truncate_to_dollars("2.99"), truncate_to_dollars("-2.99")) == [
        2,
        -2,
    ]


def test_discount_bands_include_lower_bound(evaluate):
    bands = evaluate(
        *map(ratings.discount_band, ["0.0999", "0.10", "0.13", "0.15", "0.18", "NULL"])
    )
    assert bands == ["< 10%", "10-13%", "13-15%", "15-18%", "18%+", "18%+"]
    assert evaluate(ratings.discount_band("0.07", edges=(5, 20))) == ["5-20%"]


def test_price_on_tolerance_boundary_is_at_market(evaluate):
    prices = ["1.0669", "1.067", "1.133", "1.1331"]
    positions = evaluate(
        *(ratings.price_position(as_ratio(price), as_ratio("1.10")) for price in prices)
    )
    assert positions == ["Below Market", "At Market", "At Market", "Above Market"]


@pytest.mark.parametrize(
    ("price", "benchmark", "margin", "action"),
    [
        ("0.9499", "1", "0.5501", "INCREASE"),
        ("0.95", "1", "0.60", "HOLD"),
        ("0.90", "1", "0.55", "HOLD"),
        ("1.05", "1", "0.45", "HOLD"),
        ("1.0501", "1", "0.10", "MONITOR"),
        ("1", "1", "0.4499", "MARGIN_PRESSURE"),
        ("1", "int(NULL)", "0.10", "MARGIN_PRESSURE"),
        ("0.50", "1", "int(NULL)", "HOLD"),
    ],
)
def test_price_actions(evaluate, price, benchmark, margin, action):
    assert evaluate(
        ratings.recommend_price_action(
            as_ratio(price), as_ratio(benchmark), as_ratio(margin)
        )
    ) == [action]


def test_concentration_thresholds_are_exclusive(evaluate):
    levels = evaluate(
        *(
            ratings.concentration_level(as_ratio(index))
            for index in ["0.15", "0.1501", "0.25", "0.2501"]
        )
    )
    assert levels == [
        "COMPETITIVE",
        "MODERATELY CONCENTRATED",
        "MODERATELY CONCENTRATED",
        "HIGHLY CONCENTRATED",
    ]


def test_roi_price_index_and_contract_thresholds_are_inclusive(evaluate):
    roi_ratings = evaluate(
        *(ratings.classify_roi(as_ratio(roi)) for roi in ["3", "2.99", "1.5", "1.49"])
    )
    assert roi_ratings == ["High ROI", "Moderate", "Moderate", "Below Target"]
    bands = evaluate(
        *map(ratings.price_index_band, ["99", "100", "103", "104", "NULL"])
    )
    assert bands == ["below", "par", "par", "above", None]
    states = evaluate(
        *(ratings.contract_state(lit(days)) for days in [-1, 0, 120, 121, None])
    )
    assert states == ["Expired", "Pending", "Pending", "Active", None]


def test_labels(evaluate):
    assert evaluate(labels.document_id("42L"), labels.document_id("1234567L")) == [
        "TXN-000042",
        "TXN-1234567",
    ]
    percents = evaluate(
        *(
            labels.format_signed_percent(expr(value))
            for value in ["5.9", "-12.0", "-0.0", "int(NULL)"]
        )
    )
    assert percents == ["+5.9%", "-12.0%", "+0.0%", "N/A"]
    assert evaluate(
        labels.format_millions("1204450000"), labels.format_millions("-250000")
    ) == ["$1204.5M", "$-0.3M"]
    dollars = evaluate(
        *map(labels.short_dollars, ["850.4", "999.5", "70499", "999500", "int(NULL)"])
    )
    assert dollars == ["$850", "$1K", "$70K", "$1.0M", "N/A"]
