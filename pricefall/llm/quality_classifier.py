"""Score document quality by k-nearest-neighbour voting in a latent semantic space.

Each text is a fixed-size term vector of hashed words, word shapes and word lengths. A single pass over
the corpus computes document frequencies and the term co-occurrence matrix, whose leading eigenvectors span
the latent space. A bounded set of labelled vectors is broadcast, and documents are scored against it in
blocks using exact nearest-neighbour search.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefall.llm.arrays import (
    TokenizedTexts,
    flatten_lists,
    flatten_strings,
    hash_strings,
    build_list_array,
    mix64,
    counts_to_parent_indices,
)
from pricefall.llm.examples import sample_labelled_examples
from pricefall.llm.runtime import apply_text_udf, aggregate_text_partitions

WORD_TERMS = 768
SHAPE_TERMS = 240
LENGTH_TERMS = 16
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS

# Term weights are quantised to integers up to this value, so their sums are exact regardless of partitioning.
_WEIGHT_STEPS = 1024

# Number of similarity values held in memory per block.
_BLOCK_CELLS = 2**21


@dataclass(frozen=True)
class LatentSpace:
    """A projection from term weights to latent coordinates that includes IDF weighting."""

    projection: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int) -> LatentSpace:
        """Compute the truncated SVD of the corpus TF-IDF matrix from its fixed-size Gram matrix."""
        partition_stats_df = aggregate_text_partitions(
            docs, _compute_term_statistics, "cell long, total long"
        )
        totals = (
            partition_stats_df.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        stats = np.zeros((NUM_TERMS + 1, NUM_TERMS + 1))
        stats.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        gram = stats[:NUM_TERMS, :NUM_TERMS]
        doc_freqs = stats[:NUM_TERMS, NUM_TERMS]
        num_docs = stats[NUM_TERMS, NUM_TERMS]
        idf = 1 + np.log((1 + num_docs) / (1 + doc_freqs))
        _, eigenvectors = np.linalg.eigh(gram * np.outer(idf, idf), UPLO="U")
        return cls(idf[:, None] * eigenvectors[:, -dimensions:])

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        """Return a unit-length embedding for each text, or the zero vector if it has no words."""
        vectors = compute_term_weights(texts) @ self.projection
        return (
            vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        ).astype(np.float32)


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN classifier (k = ``neighbours``) that weights votes by cosine similarity to the power ``sharpness``."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 9
    sharpness: int = 16

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        dimensions: int = 64,
    ) -> NeighbourClassifier:
        """Fit the latent space on all documents and embed at most ``max_examples`` labelled ones.

        The model uses four bytes per example per dimension (5 MB by default), regardless of corpus size.
        """
        space = LatentSpace.fit(docs, dimensions)
        embedding_dim = space.projection.shape[1]

        def embed_batch(texts: pa.StringArray) -> pa.ListArray:
            return build_list_array(
                space.embed(texts).ravel(), embedding_dim * np.arange(len(texts) + 1)
            )

        vector_col = apply_text_udf(
            docs.sparkSession, embed_batch, "array<float>"
        ).alias("vector")
        examples_df = sample_labelled_examples(docs, labels, max_examples).select(
            "doc_id", "label", vector_col
        )
        table = examples_df.toArrow().sort_by("doc_id")
        vectors, _ = flatten_lists(table["vector"].combine_chunks())
        return cls(space, vectors.reshape(-1, embedding_dim), table["label"].to_numpy())

    def vote(self, queries: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of each query's neighbours with label 1, including all ties at rank k."""
        scores = np.zeros(len(queries))
        if not len(self.labels):
            return scores
        kth_index = -min(self.neighbours, len(self.labels))
        block_size = max(_BLOCK_CELLS // len(self.labels), 1)
        example_vectors = self.vectors.T.astype(np.float64)
        for start in range(0, len(queries), block_size):
            # Rounding the float64 product makes a similarity independent of its block position, so equal vectors tie.
            similarities = (
                queries[start : start + block_size] @ example_vectors
            ).astype(np.float32)
            thresholds = np.maximum(
                np.partition(similarities, kth_index)[:, [kth_index]], np.float32(1e-6)
            )
            query_idx, example_idx = np.divmod(
                np.flatnonzero(similarities >= thresholds), len(self.labels)
            )
            weights = (
                similarities[query_idx, example_idx].astype(np.float64)
                ** self.sharpness
            )
            positive_votes, total_votes = (
                np.bincount(query_idx, w, len(similarities))
                for w in (weights * self.labels[example_idx], weights)
            )
            np.divide(
                positive_votes,
                total_votes,
                out=scores[start : start + block_size],
                where=total_votes > 0,
            )
        return scores


def score_quality(docs: DataFrame, model: NeighbourClassifier) -> DataFrame:
    """Add a ``score`` column in [0, 1] without a shuffle. Texts with no similar example, e.g. empty ones, score 0."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            broadcast_model.value.vote(broadcast_model.value.space.embed(texts))
        )

    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, score_batch, "double")
    )


def compute_term_weights(texts: pa.StringArray) -> np.ndarray:
    """Return the quantised square root of each term's relative frequency in each text."""
    words = TokenizedTexts.of(texts)
    stripped_words = pc.utf8_rtrim(words.vocabulary, string.punctuation)
    word_terms = (hash_strings(pc.utf8_lower(stripped_words)) % WORD_TERMS).astype(
        np.int64
    )[words.codes]
    length_terms = np.minimum(
        pc.utf8_length(stripped_words).to_numpy(), LENGTH_TERMS - 1
    )[words.codes]
    shape_terms = _encode_word_shapes(words.vocabulary, stripped_words)[words.codes]
    row_offsets = counts_to_parent_indices(words.counts) * NUM_TERMS
    # Shape 0 is reserved for a word that repeats the previous word.
    shape_terms[1:][
        (words.codes[1:] == words.codes[:-1]) & (row_offsets[1:] == row_offsets[:-1])
    ] = 0
    flat_indices = np.concatenate(
        [
            row_offsets + word_terms,
            row_offsets + WORD_TERMS + shape_terms,
            row_offsets + WORD_TERMS + SHAPE_TERMS + length_terms,
        ]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS).reshape(
        len(texts), NUM_TERMS
    )
    return np.rint(
        _WEIGHT_STEPS * np.sqrt(counts / np.maximum(words.counts, 1)[:, None])
    )


def _encode_word_shapes(
    words: pa.StringArray, stripped_words: pa.StringArray
) -> np.ndarray:
    """Hash each word's case, character class and trailing punctuation to a shape term, numbered from 1."""
    data, offsets = flatten_strings(words)
    punctuation_counts = np.minimum(
        np.diff(offsets) - pc.binary_length(stripped_words).to_numpy(), 3
    )
    shape = punctuation_counts << 8 | np.where(
        punctuation_counts > 0, data[offsets[1:] - 1], 0
    )
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shape = shape << 1 | predicate(stripped_words).to_numpy(zero_copy_only=False)
    return (1 + mix64(shape) % (SHAPE_TERMS - 1)).astype(np.int64)


def _compute_term_statistics(batches: Iterable[pa.StringArray]) -> pa.RecordBatch:
    """Return the Gram matrix's upper triangle, plus a column of document frequencies ending in the document count."""
    stats = np.zeros((NUM_TERMS + 1, NUM_TERMS + 1), np.int64)
    for texts in batches:
        weights = compute_term_weights(texts)
        stats[:NUM_TERMS, :NUM_TERMS] += (weights.T @ weights).astype(np.int64)
        stats[:, NUM_TERMS] += np.append(np.count_nonzero(weights, axis=0), len(texts))
    flat_indices = np.flatnonzero(np.triu(stats))
    return pa.record_batch({"cell": flat_indices, "total": stats.flat[flat_indices]})
