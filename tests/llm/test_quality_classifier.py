"""Test the latent space against a full SVD, k-NN voting against brute-force ranking, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricefall.llm import quality_classifier
from pricefall.llm.quality_classifier import (
    LatentSpace,
    NeighbourClassifier,
    score_quality,
    compute_term_weights,
)
from pricefall.llm.queries import quality_scores
from tests.llm.support import collect_multiset, documents, generate_text

# Synthetic corruptions that produce low-quality text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(sorted(text.split() * 6)),
)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_latent_space_matches_truncated_svd_of_all_documents(spark):
    texts = [
        (
            generate_text(n, 30 + n)
            if n % 4
            else TEXT_CORRUPTIONS[n % 3](generate_text(n, 50))
        )
        for n in range(60)
    ]
    weights = compute_term_weights(pa.array(texts))
    u, singular_values, _ = np.linalg.svd(
        weights * (1 + np.log(61 / (1 + (weights > 0).sum(axis=0)))),
        full_matrices=False,
    )
    expected = unit(u[:, :6] * singular_values[:6])
    vectors = LatentSpace.fit(documents(spark, list(enumerate(texts))), 6).embed(
        pa.array(texts)
    )
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-4)


def test_blockwise_voting_matches_brute_force_ranking(monkeypatch):
    monkeypatch.setattr(quality_classifier, "_BLOCK_CELLS", 700)
    rng = np.random.default_rng(9)
    examples, queries = (
        unit(rng.normal(size=(count, 5))).astype(np.float32) for count in (100, 30)
    )
    model = NeighbourClassifier(
        None, examples, rng.integers(0, 2, 100), neighbours=7, sharpness=2
    )
    for query, score in zip(queries, model.vote(queries)):
        similarities, labels = np.array(
            sorted(zip(examples @ query, model.labels))[-7:]
        ).T
        assert score == pytest.approx(
            np.average(labels, weights=similarities**2), abs=1e-5
        )


def test_voting_includes_tied_neighbours_and_ignores_opposite_vectors():
    model = NeighbourClassifier(
        None, np.float32([[1, 0]] * 4), np.array([1, 0, 0, 0]), neighbours=1
    )
    assert model.vote(np.float32([[1, 0], [-1, 0], [0, 0]])).tolist() == [0.25, 0, 0]


def test_scores_unseen_corrupted_text_low_and_clean_text_high(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 60)
                if n % 2
                else TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
            ),
        )
        for n in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(90)], "doc_id long, label int"
    )
    docs_df = documents(spark, [*rows, (200, None), (202, " ")])
    model = NeighbourClassifier.fit(docs_df, labels_df, max_examples=80)
    assert model.vectors.shape == (80, 64)
    scores = dict(
        collect_multiset(score_quality(docs_df, model), "doc_id", "score").keys()
    )
    assert (
        all(round(score) == doc_id % 2 for doc_id, score in scores.items())
        and scores[200] == scores[202] == 0
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scores = quality_scores(spark, large_dir).where("held_out").toPandas()
    labelled_scores = scores.merge(
        pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    )
    pass_rates = labelled_scores.groupby("quality").predicted.mean()
    assert pass_rates[0] <= 0.02 and pass_rates[1] >= 0.99
