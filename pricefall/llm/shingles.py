"""Word shingling and pairwise Jaccard comparison of a bounded tile of shingle sets within one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricefall.llm.arrays import (
    TokenizedTexts,
    flatten_lists,
    hash_strings,
    build_list_array,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    places,
    find_runs,
)
from pricefall.llm.components import find_local_roots

# Each seed defines a different global ordering of the shingles.
ORDER_SEEDS = (1, 2, 3)

# Number of 64-bit bitset words to intersect per batch.
_WORDS_PER_BATCH = 2**18


def shingle_sets(texts: pa.StringArray, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(counts_to_offsets(words.counts)[1:], width),
        0,
    )
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = np.repeat(counts_to_offsets(words.counts + width)[:-1], counts) + places(
        counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    for word_offset in range(width):
        shingles = mix64(shingles + padded[starts + word_offset])
    shingles = shingles.view(np.int64)
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = np.zeros(len(shingles), bool)
    is_distinct[find_runs(shingles)[0]] = is_distinct[offsets[:-1][counts > 0]] = True
    return build_list_array(
        shingles[is_distinct], counts_to_offsets(is_distinct)[offsets]
    )


def link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Prefix-filter the candidate pairs assigned to a tile and verify their Jaccard similarity.

    Return one row per matched set, not per pair, with its id (``node``), the smallest node in its connected
    component within the tile (``other``), and the number of documents it matches in this tile (``links``).
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = _split_list_column(tile["shingles"])
    sizes = np.array([len(shingles) for shingles in sets])
    left, right = _generate_candidate_pairs(tile, sizes, threshold_pct)
    for seed in ORDER_SEEDS:
        if len(left):
            prefixes_overlap = (
                compute_intersection_sizes(
                    [select_prefix(shingles, seed, threshold_pct) for shingles in sets],
                    left,
                    right,
                )
                > 0
            )
            left = left[prefixes_overlap]
            right = right[prefixes_overlap]
    intersection_sizes = compute_intersection_sizes(sets, left, right)
    is_similar = 100 * intersection_sizes >= threshold_pct * (
        sizes[left] + sizes[right] - intersection_sizes
    )
    left, right = left[is_similar], right[is_similar]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def select_prefix(shingles: np.ndarray, seed: int, threshold_pct: int) -> np.ndarray:
    """Return the smallest shingle hashes under ``seed``, taking one more than a similar set can be missing."""
    max_missing = len(shingles) * (100 - threshold_pct) // 100
    return np.partition(mix64(shingles ^ seed), max_missing)[: max_missing + 1]


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitsets over values that occur more than once."""
    counts = np.zeros(len(left), np.int64)
    if not len(left):
        return counts
    _, value_indices, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    bit_positions = counts_to_offsets(frequencies > 1)
    is_shared = frequencies[value_indices] > 1
    row = counts_to_parent_indices([len(values) for values in sets])[is_shared]
    column = bit_positions[value_indices[is_shared]]
    bitsets = np.zeros((len(sets), bit_positions[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64)
    )
    batch_size = max(_WORDS_PER_BATCH // bitsets.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return counts


def _generate_candidate_pairs(
    tile: pa.Table, sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass the size filter and are assigned exclusively to this tile.

    A pair is assigned by its smallest shared hub, the size band of the smaller set, and the blocks of both sets.
    """
    block = tile["block"].to_numpy()
    in_home_band = tile["at_home"].to_numpy()
    meets_min_size = 100 * sizes[:, None] >= threshold_pct * sizes
    is_candidate = (
        meets_min_size & meets_min_size.T & (in_home_band[:, None] | in_home_band)
    )
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= block[:, None] != block
    left, right = np.nonzero(np.triu(is_candidate, 1))
    hub = tile["bucket"][0]["hub"].as_py()
    is_min_shared_hub = (
        compute_intersection_sizes(
            [hubs[hubs < hub] for hubs in _split_list_column(tile["hubs"])], left, right
        )
        == 0
    )
    return left[is_min_shared_hub], right[is_min_shared_hub]


def _split_list_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    values, offsets = flatten_lists(column.combine_chunks())
    return np.split(values, offsets[1:-1])
