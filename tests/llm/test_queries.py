"""Test every corpus query on realistic, edge-case and empty tables, against its reference SQL where available."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pricefall import catalog
from pricefall.cli import main
from tests.support.compare import assert_same_table, run_sql

QUERIES = catalog.queries(["llm"])


@pytest.fixture(scope="module", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, corpus):
    """Run all queries concurrently, since small queries spend most of their time waiting."""

    def run_query(query):
        result_df = query(spark.newSession(), corpus)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_result_for_every_input_row(name, corpus, results):
    result, plan = results[name].result()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if sql := catalog.get_reference_sql(QUERIES[name]):
        assert_same_table(result, run_sql(sql, corpus))
    output_docs = (
        result.filter(pc.field("piece") == 0)
        if "piece" in result.column_names
        else result
    )
    input_docs = pq.read_table(f"{corpus}/documents.parquet")
    assert Counter(output_docs["doc_id"].to_pylist()) == Counter(
        input_docs["doc_id"].to_pylist()
    )
    for row in result.to_pylist() if "score" in result.column_names else ():
        assert (
            0 <= row["score"] <= 1
            and row["predicted"] == (row["score"] >= 0.5)
            and row["held_out"] is not None
        )


def test_quality_rules_use_no_python_udfs_or_shuffles(results):
    _, plan = results["quality_rule_verdicts"].result()
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Exchange")
        if operator in plan
    ]


def test_sentencepiece_round_trip_preserves_every_text(results):
    result, _ = results["sentence_piece_round_trip"].result()
    assert all(result["round_trip"].to_pylist())


def test_cli_passes_options_to_query(spark, odd_corpus, tmp_path):
    main(
        [
            "balanced_shards",
            odd_corpus,
            "--shards",
            "2",
            "--save",
            f"{tmp_path}/shards",
        ],
        QUERIES,
    )
    assert {
        row.shard for row in spark.read.parquet(f"{tmp_path}/shards").collect()
    } == {0, 1}
