"""Toxicity scoring for deobfuscated text.

The scorer matches lexicon terms (``cues``) in the deobfuscated text: whole words, and stems such as ``idio-``.
Each term is weighted by the log ratio of its frequency in toxic and clean examples. A logistic regression maps
a text's top-k word weights and its length to a probability, so thousands of harmless words neither dilute a
toxic term nor add up to a false positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from pricefall.llm.arrays import (
    TokenizedTexts,
    flatten_lists,
    build_list_array,
    counts_to_parent_indices,
    places,
    iter_text_slices,
)
from pricefall.llm.deobfuscation import CharacterModel, deobfuscate_texts
from pricefall.llm.examples import sample_labelled_examples
from pricefall.llm.runtime import apply_text_udf, map_batches, work_tables

STEM_LENGTH = 4
TOP_K_WORDS = 4

# Maximum number of occurrences of a term counted per example.
MAX_REPEATS = 3

# Additive smoothing shrinks the weights of rare terms toward zero.
_SMOOTHING_PSEUDOCOUNT = 3

_L2_PENALTY = 0.3
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Lexicon:
    """The highest-weighted terms with their clean and toxic counts. Out-of-vocabulary terms have weight ``floor``."""

    cues: pa.StringArray
    counts: np.ndarray
    toxic_share: float
    floor: float

    @classmethod
    def fit(cls, examples: DataFrame, max_terms: int) -> Lexicon:
        """Count the terms of the deobfuscated examples in Spark and collect the top ``max_terms`` by weight."""
        toxic_share = examples.selectExpr(
            "(count_if(label = 1) + 1) / (count(*) + 2)"
        ).first()[0]
        partial_counts = map_batches(
            examples, _count_terms, "cue string, clean long, toxic long"
        )
        totals = partial_counts.groupBy("cue").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
        term_odds = totals.withColumn(
            "odds", _compute_smoothed_odds(col("clean"), col("toxic"), toxic_share)
        )
        top_terms = (
            term_odds.where("cue IS NOT NULL AND odds > 1")
            .orderBy(desc("odds"), "cue")
            .limit(max_terms)
            .toArrow()
        )
        floor = (
            np.log(pc.min(top_terms["odds"]).as_py())
            if len(top_terms) == max_terms
            else 0.0
        )
        counts = np.stack(
            [top_terms["clean"].to_numpy(), top_terms["toxic"].to_numpy()]
        )
        return cls(top_terms["cue"].combine_chunks(), counts, toxic_share, floor)

    def profiles(
        self, texts: pa.StringArray, training_label: int | None = None
    ) -> np.ndarray:
        """Return features for each deobfuscated text: its top-k word weights minus ``floor``, then its negative log length.

        For training examples, pass ``training_label`` to exclude each text's own counts (leave-one-out) and avoid leakage.
        """
        words = TokenizedTexts.of(texts)
        text_indices = counts_to_parent_indices(words.counts)
        word_scores = np.zeros(len(words.codes))
        for terms in _extract_words_and_stems(words.vocabulary):
            term_ids = (
                pc.index_in(terms, value_set=self.cues)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            matches = np.flatnonzero(term_ids >= 0)
            counts = self.counts[:, term_ids[matches]]
            if training_label is not None:
                _, inverse, term_freqs = np.unique(
                    text_indices[matches] << 32 | term_ids[matches],
                    return_inverse=True,
                    return_counts=True,
                )
                counts[training_label] -= np.minimum(term_freqs, MAX_REPEATS)[inverse]
            word_scores[matches] = np.maximum(
                word_scores[matches],
                np.log(_compute_smoothed_odds(*counts, self.toxic_share)) - self.floor,
            )
        top_indices = np.flatnonzero(word_scores)
        top_indices = top_indices[
            np.lexsort((-word_scores[top_indices], text_indices[top_indices]))
        ]
        rank = places(np.bincount(text_indices[top_indices]))
        top_indices = top_indices[rank < TOP_K_WORDS]
        rank = rank[rank < TOP_K_WORDS]
        features = np.zeros((len(texts), TOP_K_WORDS + 1))
        features[text_indices[top_indices], rank], features[:, -1] = word_scores[
            top_indices
        ], -np.log1p(words.counts)
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier combining a deobfuscation language model, a lexicon and a logistic regression."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        max_terms: int = 100_000,
    ) -> ToxicityModel:
        """Fit the language model on all documents, and the scorer on at most ``max_examples`` labelled ones.

        Examples are deduplicated after deobfuscation. If none is toxic, all scores stay below 0.5.
        """
        character_model = CharacterModel.fit(docs)
        deobfuscated = deobfuscate_texts(
            sample_labelled_examples(docs, labels, max_examples), character_model
        )
        with work_tables(docs.sparkSession) as materialize:
            examples = materialize(
                deobfuscated.selectExpr("label", "restored AS text").distinct()
            )
            lexicon = Lexicon.fit(examples, max_terms)
            return cls(
                character_model,
                lexicon,
                *_fit_logistic_regression(
                    *_collect_training_features(examples, lexicon)
                ),
            )

    def score(self, texts: pa.StringArray) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = self.lexicon.profiles(self.characters.restore(texts))
        return pa.array(
            _logistic(self.bias + features @ self.weights) * (features[:, 0] > 0)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 without a shuffle. Texts with no lexicon match, including null or empty ones, get 0."""
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )


def _compute_smoothed_odds[Counts: (Column, np.ndarray)](
    clean: Counts, toxic: Counts, toxic_share: float
) -> Counts:
    return (toxic / toxic_share + _SMOOTHING_PSEUDOCOUNT) / (
        clean / (1 - toxic_share) + _SMOOTHING_PSEUDOCOUNT
    )


def _extract_words_and_stems(
    words: pa.StringArray,
) -> tuple[pa.StringArray, pa.StringArray]:
    """Return the words and their stems. The stem is null for words shorter than ``STEM_LENGTH``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "", "-"
    )
    return words, pc.if_else(
        pc.greater_equal(pc.utf8_length(words), STEM_LENGTH), stems, None
    )


def _iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.StringArray]]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                yield label, texts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, texts in _iter_texts_by_label(batches):
        words = TokenizedTexts.of(texts)
        for terms in _extract_words_and_stems(words.vocabulary):
            encoded = terms.dictionary_encode(null_encoding="encode")
            text_term_keys, term_freqs = np.unique_counts(
                counts_to_parent_indices(words.counts) << 32
                | encoded.indices.to_numpy()[words.codes]
            )
            counts = np.bincount(
                text_term_keys.astype(np.int32), np.minimum(term_freqs, MAX_REPEATS)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "cue": encoded.dictionary,
                    "clean": (1 - label) * counts,
                    "toxic": label * counts,
                }
            )


def _collect_training_features(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    num_features = TOP_K_WORDS + 1

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            features = build_list_array(
                lexicon.profiles(texts, label).ravel(),
                num_features * np.arange(len(texts) + 1),
            )
            yield pa.record_batch(
                {"label": np.full(len(texts), label), "profile": features}
            )

    table = map_batches(
        examples, extract_features, "label long, profile array<double>"
    ).toArrow()
    features = flatten_lists(table["profile"].combine_chunks())[0].reshape(
        -1, num_features
    )
    labels = table["label"].to_numpy()
    # Floating-point sums are order-dependent, so sort the rows to make the fit independent of partitioning.
    order = np.lexsort((labels, *features.T))
    return features[order], labels[order]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by Newton's method, dropping features and refitting until no weight is negative."""
    # Append an intercept column and a pseudo-observation: an empty text labelled clean.
    design_matrix = np.pad(
        np.pad(features, ((0, 1), (0, 0))), ((0, 0), (0, 1)), constant_values=1
    )
    labels = np.append(labels, 0)
    ridge = np.diag([*[_L2_PENALTY] * features.shape[1], _L2_PENALTY / 100])
    while True:
        weights = np.zeros(design_matrix.shape[1])
        for _ in range(_NEWTON_STEPS):
            probabilities = _logistic(design_matrix @ weights)
            hessian = (
                design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
                + ridge
            )
            weights += np.linalg.solve(
                hessian, design_matrix.T @ (labels - probabilities) - ridge @ weights
            )
        if weights[:-1].min() >= 0:
            return weights[:-1], float(weights[-1])
        design_matrix[:, weights[:-1].argmin()] = 0


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
