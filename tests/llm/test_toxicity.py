"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import re
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricefall.llm import deobfuscation
from pricefall.llm.corpus import QUALITY, TOXICITY, read_documents
from pricefall.llm.deobfuscation import CharacterModel, count_ngrams, deobfuscate_texts
from pricefall.llm.examples import sample_labelled_examples
from pricefall.llm.queries import toxicity_scores
from pricefall.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

INSULTS = ("idiot", "stupid", "loser", "fool", "worthless")
DEOBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$tup!d!!": "stupid",
    "w0r7h1e$$": "worthless",
    "l o s e r": "loser",
    "S.T.U.P.I.D": "stupid",
    "stu pid": "stupid",
    "idiiiiot": "idiot",
    "fooooool": "fool",
    "l 0 5 3 r": "loser",
    "f o o l i d i o t": "fool idiot",
    "Bade, fool.": "bade fool",
    "10535": "10535",
    "": "",
    "...": "",
}


def corpus():
    rng = Random(8)
    return [
        (n, f"{generate_text(n, 40)} {' '.join(rng.sample(INSULTS, 2)) * (n % 4 == 0)}")
        for n in range(400)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.fit(
        documents(spark, corpus()),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )


def test_character_model_counts_ngrams_from_all_documents(model):
    local_model = CharacterModel.from_counts(
        count_ngrams([pa.array([text for _, text in corpus()])])
    )
    assert np.array_equal(model.characters.costs, local_model.costs)
    assert np.exp(-local_model.costs.reshape(-1, 36)[1:]).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )


def test_deobfuscates_leetspeak_spacing_and_repeated_characters(spark, model):
    restored_df = deobfuscate_texts(
        documents(spark, list(enumerate(DEOBFUSCATION_CASES))), model.characters
    )
    assert (
        dict(collect_multiset(restored_df, "text", "restored").keys())
        == DEOBFUSCATION_CASES
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(5)
    num_lattices = 20
    length = 5
    symbols = rng.integers(0, 8, (num_lattices * length, 4))
    channel_costs = rng.uniform(0, 9, (num_lattices * length, 4))

    def path_cost(start, path):
        steps = list(enumerate(path, start))
        decoded = np.array([symbols[step] for step in steps if step[1] != 3], np.uint8)
        return (
            sum(channel_costs[step] for step in steps)
            + model.characters.costs[deobfuscation._encode_ngrams(decoded)].sum()
        )

    best_paths = model.characters._viterbi(
        symbols, channel_costs, np.arange(len(symbols)) % length == 0
    )
    for start in range(0, len(symbols), length):
        min_cost = min(
            path_cost(start, path) for path in product(range(4), repeat=length)
        )
        assert path_cost(start, best_paths[start : start + length]) == pytest.approx(
            min_cost, abs=1e-3
        )


def test_drop_toxic_detects_obfuscated_insults_and_insults_at_end_of_long_text(
    spark, model
):
    toxic_texts = [
        "1d10t l0$3r",
        f"{generate_text(900, 30)} s t u p i d fooool",
        f"{generate_text(901, 50_000)} stupid idiot",
    ]
    clean_df = documents(
        spark, [*make_edge_case_documents(), (20, generate_text(902, 300))]
    )
    docs_df = clean_df.union(documents(spark, list(enumerate(toxic_texts, 30))))
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(clean_df)


@pytest.mark.parametrize("given", [[], [(6, 0), (8, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, given):
    docs_df = documents(spark, make_edge_case_documents())
    scores = collect_multiset(
        score_toxicity(docs_df, ToxicityModel.fit(docs_df, labels(spark, given))),
        "score",
    )
    assert scores == {(0,): len(make_edge_case_documents())}


def test_sampled_examples_are_capped_and_deduplicated_by_doc_id(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"), (4, "e")]
    )
    labels_df = labels(
        spark,
        [
            (1, 0),
            (1, 1),
            (2, 0),
            (3, None),
            (None, 1),
            (4, 5),
            *((n, 1) for n in range(50, 90)),
        ],
    )
    assert collect_multiset(sample_labelled_examples(docs_df, labels_df, 2)) == {
        (1, 1, "b"): 1,
        (2, 0, ""): 1,
    }
    assert sample_labelled_examples(docs_df, labels_df, 1).count() == 1


@pytest.mark.parametrize(
    ("task", "folds", "held_out"), [(TOXICITY, 5, 0), (QUALITY, 3, 1)]
)
def test_training_labels_exclude_held_out_fold(
    spark, sample_dir, task, folds, held_out
):
    training_folds = {
        crc32(str(row.doc_id).encode()) % folds
        for row in task.training_labels(spark, sample_dir).collect()
    }
    assert training_folds == set(range(folds)) - {held_out}


def test_held_out_predictions_meet_recall_and_false_positive_thresholds(
    spark, large_dir
):
    scores = toxicity_scores(spark, large_dir).where("held_out").toPandas()
    labelled_scores = scores.merge(
        pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    )
    assert labelled_scores.query("toxic == 0").predicted.mean() <= 0.005
    assert labelled_scores.query("toxic == 1").predicted.mean() >= 0.9
    # Some low-quality documents are labelled toxic even though their text no longer contains any insults.
    assert labelled_scores.query("toxic == 1 and quality == 1").predicted.mean() >= 0.98


def test_toxic_documents_are_detected_when_all_insults_are_obfuscated(spark, large_dir):
    model = ToxicityModel.fit(
        read_documents(spark, large_dir), TOXICITY.training_labels(spark, large_dir)
    )
    insult_pattern = re.compile(
        r"\b(?:{})\b".format(
            "|".join(filter(str.isalpha, model.lexicon.cues[:20].to_pylist()))
        )
    )
    texts = pq.read_table(f"{large_dir}/documents.parquet")["text"].to_pylist()
    toxic_texts = [text for text in texts if len(insult_pattern.findall(text)) > 1]
    for obfuscate in (
        lambda match: match[0].translate(str.maketrans("aeiost", "4310$7")),
        lambda match: " ".join(match[0]),
        lambda match: match[0][:2] + match[0][1] * 3 + match[0][2:],
    ):
        scores = model.score(
            pa.array([insult_pattern.sub(obfuscate, text) for text in toxic_texts])
        ).to_numpy()
        assert len(scores) > 100 and (scores >= 0.5).mean() >= 0.98
