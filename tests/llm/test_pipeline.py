"""Test the pipeline end to end on a corpus seeded with known cases. All insults and addresses are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricefall.llm.corpus import PACKING_TOKENIZER, read_documents
from pricefall.llm.tokenizer import ID_TYPE, resolve_tokenizer_path
from pricefall.sources.scratch import materialize
from tests.llm.support import generate_text, write_corpus


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(60)} | {
        60: f"{generate_text(60, 20)} ann@example.org {generate_text(61, 3000)}"
    }
    toxic = {n: f"{generate_text(n, 100)} stupid idiot" for n in range(100, 130)}
    duplicates = {200: clean[1], 201: clean[1].replace(" ", "  ")}
    near_duplicates = {300: f"{clean[2]} More.", 301: clean[2].replace("a", "A")}
    labels = [(n, 1, int(n in toxic)) for n in [*range(40), *range(100, 120)]]
    corpus_dir = write_corpus(
        tmp_path, list((clean | toxic | duplicates | near_duplicates).items()), labels
    )

    docs_df = read_documents(spark, corpus_dir)
    remaining = clean | toxic | duplicates | near_duplicates
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, near_duplicates, {}]
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in removed
        }
        assert docs_df.dtypes == input_df.dtypes and sorted(
            row.doc_id for row in docs_df.collect()
        ) == sorted(remaining)
    clean[60] = clean[60].replace("ann@example.org", "[EMAIL]")
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        n: (t, len(t)) for n, t in clean.items()
    }

    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .orderBy("doc_id", "piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    expected = [
        token
        for text in clean.values()
        for token in (*tokenizer.encode(text, add_special_tokens=False).ids, 0)
    ]
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), ID_TYPE).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("corpus", "kept"),
    [
        ("odd_corpus", [1, 3, 4, 6, None, 8, 8, 9, 10, -(2**63), 2**63 - 1]),
        ("empty_corpus", []),
    ],
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, corpus, kept):
    chunks_df = corpus_pipeline.run(spark, request.getfixturevalue(corpus))
    assert Counter(
        row.doc_id for row in chunks_df.where("piece = 0").collect()
    ) == Counter(kept)
