"""Tests for the dashboard JSON document and recommendation cards."""

import json
from pathlib import Path

import pytest

from pricefall import Star
from pricefall.dashboard import document, queries
from pricefall.operators.digest import LedgerDigest
from pricefall.plans.queries import build_star_schema
from tests.support.compare import assert_same_table
from tests.support.example import write_example
from tests.support.tables import collect_rows, sale


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    build_star_schema(spark, write_example(folder / "input"), str(folder / "star"))
    return str(folder / "star")


@pytest.fixture(scope="module")
def sections(spark, example_dir):
    star = Star.from_parquet(spark, example_dir)
    return document.build_sections(LedgerDigest.of(star.ledger), star, 2025)


def read_pages(folder):
    return [
        json.loads(line)
        for file in Path(folder).glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_small_dataset_produces_complete_single_page_document(sections, tmp_path):
    document.write_document(sections, 2025, str(tmp_path))
    (page,) = read_pages(tmp_path)
    assert " ".join(page).endswith(
        "quarterly monthly products promos distributors insights recommendations"
    )
    assert page["quarterly"][2] == {
        "period": 3,
        "label": "Q3",
        "revenue": 409,
        "rebate": 130,
        "asp": 1.0835,
    }
    assert [
        (product["label"], product["competitor_price"]) for product in page["products"]
    ] == [
        ("Alpha", 1.1),
        ("Delta Toric", 1.35),
        ("Beta Toric", 6.0),
        ("Gamma", None),
    ]
    fields = ("distributor_name", "contract_state", "renewal_month", "risk")
    assert [
        tuple(map(distributor.get, fields)) for distributor in page["distributors"]
    ] == [
        ("North", "Pending", "Apr 2026", "Concentration"),
        ("South", "Expired", "Aug 2025", "Renewal"),
        ("West", None, None, "Stable"),
    ]
    assert [insight["subject"] for insight in page["insights"]] == [
        "Gamma",
        "M4",
        "North",
        "M1",
        "Alpha One",
    ]
    assert (
        page["insights"][2]["headline"]
        == "North is the largest buyer, with 72.7% of revenue"
    )
    assert [row["action"] for row in page["recommendations"]] == [
        "INCREASE",
        "HOLD",
        "MONITOR",
        "MARGIN_PRESSURE",
    ]


def test_paginated_sections_round_trip_and_rerun_overwrites(spark, sections, tmp_path):
    document.write_document(sections, 2025, str(tmp_path))
    document.write_document(sections, 2025, str(tmp_path), page_size=2)
    assert sorted(page["page"] for page in read_pages(tmp_path)) == [0, 1, 2, 3, 4]
    for name, section_df in document.read_sections(spark, str(tmp_path)).items():
        assert_same_table(section_df.toArrow(), sections[name].toArrow())


def test_pages_include_total_counts_and_read_fails_on_missing_page(
    spark, sections, tmp_path
):
    document.write_document(sections, 2025, str(tmp_path / "whole"), page_size=2)
    pages = read_pages(tmp_path / "whole")
    assert {
        (page["page_count"], page["lengths"]["distributors"]) for page in pages
    } == {(5, 3)}
    (tmp_path / "cut.json").write_text(
        "\n".join(json.dumps(page) for page in pages if page["page"] != 4)
    )
    with pytest.raises(ValueError, match="stated number of pages, monthly"):
        document.read_sections(spark, str(tmp_path / "cut.json"))


def test_compact_document_uses_short_keys_and_includes_cards(spark, example_dir):
    rows = (
        queries.publish_compact_dashboard(spark, example_dir)
        .where("position = 1")
        .collect()
    )
    first_by_section = {row.section: json.loads(row.element) for row in rows}
    assert list(first_by_section) == list(document.SECTION_SCHEMAS)
    assert list(first_by_section["insights"]) == ["t", "d"]
    assert first_by_section["quarterly"] == {"q": "Q1", "r": 328, "rb": 0, "a": 0.8964}
    assert [
        first_by_section["promos"][key] for key in ("n", "sp", "ir", "roi", "s")
    ] == ["Full Year", 20, 86, 4.3, "g"]
    assert [
        first_by_section["distributors"][key] for key in ("n", "gr", "rk", "rc")
    ] == ["North", "N/A", "Concentration", "a"]
    assert first_by_section["recommendations"]["e"] == [
        "72.7% of revenue",
        "Growth N/A",
        "Contract pending (ends Apr 2026)",
    ]


def test_year_without_sales_produces_document_with_empty_sections(
    spark, example_dir, tmp_path
):
    assert queries.publish_dashboard_document(
        spark, example_dir, str(tmp_path), year=2030
    ).isEmpty()
    (page,) = read_pages(tmp_path / "dashboard.json")
    assert (page["year"], [page[name] for name in document.SECTION_SCHEMAS]) == (
        2030,
        [[]] * 7,
    )


def test_insights_include_supporting_metrics(spark, example_dir, tmp_path):
    insights = collect_rows(queries.written_insights(spark, example_dir, str(tmp_path)))
    shares = [1009.83 / 1388.46, 334.26 / 1388.46, 44.36 / 1388.46]
    expected = [
        0,
        86.17 - 30,
        10_000 * sum(share**2 for share in shares),
        75,
        0.05 * 928.83,
    ]
    assert [insight["evidence"] for insight in insights] == pytest.approx(
        expected, rel=1e-3
    )
    assert (
        insights[1]["detail"]
        == "The sales that it paid for brought $56 more revenue than their rebates cost."
    )
    (page,) = read_pages(tmp_path / "insights.json")
    assert [{"year": 2025} | insight for insight in page["insights"]] == insights


def test_price_insight_reports_volume_decline(spark, tmp_path):
    sales = [
        sale(1, "2025-02-01", quantity_boxes=8),
        sale(2, "2025-08-01", quantity_boxes=6, discount_pct="0.01"),
    ]
    insights_df = queries.written_insights(
        spark, write_example(tmp_path, fact_transactions=sales)
    )
    assert insights_df.where("kind = 'price_rise'").first()[-2:] == (
        "Alpha leads on price change into the second half: +10.0%",
        "The family's volume fell by 25.0% from the first half of the year to the second.",
    )


def test_recommendation_cards_include_supporting_metrics(spark, example_dir):
    cards = collect_rows(queries.written_recommendations(spark, example_dir))
    assert [(card["position"], card["title"], card["impact"]) for card in cards] == [
        (1, "Depend less on North", "Shift $593"),
        (2, "Renew the contract of South", "$334 of revenue at stake"),
        (3, "Run First Fit (New Fit) again", "$75 of margin after rebates"),
        (4, "Run Full Year (Annual) again", "$30 of margin after rebates"),
        (5, "Raise the price of Alpha One", "+$19 a year"),
        (6, "Restore the margin of Gamma Three", "$4 of margin short"),
        (7, "Cut the reward of Change Over (Switch)", "Save $1"),
    ]
    assert (
        cards[4]["evidence"]
        == "Net price $0.87 against $1.10 at competitors; Margin 59.7%; Revenue $929"
    )
    assert (
        cards[6]["argument"]
        == "At the same redemptions, $29 instead of $30 would return 3x."
    )


def test_margin_cards_exclude_null_costs_and_omit_missing_competitors(spark, tmp_path):
    low_margin_fields = {"discount_pct": 0, "cogs_per_lens": "0.75"}
    sales = [
        sale(1, product_name="No costs", cogs_per_lens=None, quantity_boxes=900),
        sale(
            2, product_name="No costs", cogs_per_lens=None, discount_pct=1, margin_pct=0
        ),
        sale(
            3,
            product_name="No rival",
            replacement="Bi-weekly",
            quantity_boxes=10,
            **low_margin_fields,
        ),
        sale(
            4,
            product_name="No rival",
            replacement="Bi-weekly",
            quantity_boxes=500,
            cogs_per_lens=None,
        ),
        sale(5, product_name="Rivalled", **low_margin_fields),
    ]
    cards_df = queries.written_recommendations(
        spark, write_example(tmp_path, fact_transactions=sales)
    )
    assert cards_df.where("topic = 'price'").select(
        "subject", "impact_dollars", "argument"
    ).collect() == [
        ("No rival", 180, "Its sales with a known cost earn 25.0%, under 45%."),
        (
            "Rivalled",
            18,
            "Its sales with a known cost earn 25.0%, under 45%. Competitors ask $1.10.",
        ),
    ]


def test_cards_have_no_empty_fields_or_unresolved_placeholders(spark, data_dir):
    for card in collect_rows(queries.written_recommendations(spark, data_dir)):
        assert all(card.values())
        assert (
            "{"
            not in card["title"] + card["impact"] + card["argument"] + card["evidence"]
        )
