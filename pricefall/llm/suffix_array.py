"""Suffix-array search for all occurrences of many short patterns in a text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricefall.llm.arrays import counts_to_parent_indices, places, find_runs

# Symbols are big-endian so that bytewise comparison matches numeric order. 0 matches nothing and sorts first.
_SYMBOL_DTYPE = np.dtype(">u2")
_MAX_SYMBOL_SENTINEL = 0xFFFF


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` 16-bit symbols, using prefix doubling."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(3, np.uint16)).astype(np.uint64)
    keys = (
        padded[:size] << 48
        | padded[1 : size + 1] << 32
        | padded[2 : size + 2] << 16
        | padded[3:]
    )
    order, prefix_length = np.argsort(keys), 4
    while prefix_length < depth:
        ranks = np.zeros(size + prefix_length, np.int64)
        ranks[order] = counts_to_parent_indices(find_runs(keys[order])[1]) + 1
        keys = ranks[:size] * (size + 1) + ranks[prefix_length:]
        # Most suffixes are already in order, which makes a stable sort faster.
        order = order[np.argsort(keys[order], kind="stable")]
        prefix_length = 2 * prefix_length
    return order


class Patterns:
    """A multi-pattern matcher for distinct, non-empty strings."""

    def __init__(self, patterns: Sequence[str]) -> None:
        alphabet = sorted(
            {ord(character) for pattern in patterns for character in pattern}
        )
        if len(alphabet) >= _MAX_SYMBOL_SENTINEL:
            raise ValueError(
                f"The patterns may use {_MAX_SYMBOL_SENTINEL - 1} different characters at most."
            )
        self._letter_of = np.zeros(0x110000, np.uint16)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        lengths = np.array([len(pattern) for pattern in patterns])
        self._depth = int(lengths.max())
        encoded_patterns = np.zeros((len(patterns), self._depth), np.uint16)
        encoded_patterns[counts_to_parent_indices(lengths), places(lengths)] = (
            self._letter_of[[*map(ord, "".join(patterns))]]
        )
        self._order = np.argsort(self._keys(encoded_patterns)).astype(np.int32)
        self._lowest = self._keys(encoded_patterns[self._order])
        self._highest = self._keys(
            np.where(encoded_patterns == 0, _MAX_SYMBOL_SENTINEL, encoded_patterns)[
                self._order
            ]
        )

    def occurrences(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match contained within one of the concatenated texts."""
        symbols = np.insert(self._letter_of[code_points], offsets[1:], 0)
        positions = np.insert(
            np.arange(len(code_points), dtype=np.int32), offsets[1:], 0
        )
        suffix_array = build_suffix_array(symbols, self._depth)
        padded = np.append(symbols, np.zeros(self._depth, np.uint16)).astype(
            _SYMBOL_DTYPE
        )
        suffixes = self._keys(sliding_window_view(padded, self._depth)[suffix_array])
        range_starts = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._highest, "right") - range_starts
        return positions[suffix_array][
            np.repeat(range_starts, counts) + places(counts)
        ], np.repeat(self._order, counts)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(rows, _SYMBOL_DTYPE)
            .view(f"S{_SYMBOL_DTYPE.itemsize * self._depth}")
            .ravel()
        )
