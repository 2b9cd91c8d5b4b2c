"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricefall.llm.arrays import counts_to_offsets, find_runs

# A rule takes three integers to store and saves one per replacement.
MIN_PAIR_COUNT = 4

# Stop after the first round that shrinks the sequence by less than this fraction.
MIN_COMPRESSION_GAIN = 0.03


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ``symbols``, where values below ``terminals`` are token ids.

    Nonterminal ``terminals + r`` produces ``left[r]`` followed by ``right[r]``, and expands to ``lengths[r]`` ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Grammar:
        """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols.

        Replacing one pair at a time would need a pass per rule. Instead, each round replaces every occurrence
        that is more frequent than the two pairs overlapping it, as sequential Re-Pair would replace those first.
        """
        symbols = token_ids.astype(np.int32)
        num_terminals = int(symbols.max(initial=0)) + 1
        left = right = np.empty(0, np.int32)
        lengths = np.ones(num_terminals, np.int32)
        while len(symbols) >= 2 * MIN_PAIR_COUNT:
            positions, pair_counts = _select_pairs_to_replace(symbols, len(lengths))
            first_positions = positions[counts_to_offsets(pair_counts)[:-1]]
            new_left = symbols[first_positions]
            new_right = symbols[first_positions + 1]
            symbols[positions] = np.repeat(
                np.arange(
                    len(lengths), len(lengths) + len(pair_counts), dtype=np.int32
                ),
                pair_counts,
            )
            symbols[positions + 1] = -1
            symbols = symbols.compress(symbols >= 0)
            left = np.append(left, new_left)
            right = np.append(right, new_right)
            lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
            if len(positions) < MIN_COMPRESSION_GAIN * len(symbols):
                break
        return cls(num_terminals, left, right, lengths[num_terminals:], symbols)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, using rule lengths to expand only the symbols covering that range."""
        lengths = np.append(np.ones(self.terminals, np.int32), self.lengths)
        offsets = counts_to_offsets(lengths.take(self.symbols))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        token_ids = np.empty(offsets[last] - offsets[first], np.int32)
        while len(symbols):
            token_ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols.take(nonterminal_indices) - self.terminals
            positions = positions.take(nonterminal_indices)
            left = self.left.take(rules)
            right = self.right.take(rules)
            symbols = np.append(left, right)
            positions = np.append(positions, positions + lengths.take(left))
        return token_ids[start - offsets[first] : stop - offsets[first]]


def _select_pairs_to_replace(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one round's non-overlapping replacement positions, grouped by pair, and the count for each pair."""
    pairs, positions = _sort_adjacent_pairs(symbols, alphabet_size)
    starts, counts = find_runs(pairs)
    is_frequent = counts >= MIN_PAIR_COUNT
    positions = positions[np.repeat(is_frequent, counts)]
    starts = starts.compress(is_frequent)
    counts = counts.compress(is_frequent)
    # Break ties by pair hash, so repeated passages are segmented consistently, and then by position parity.
    rank = (
        np.minimum(counts, 2**21) << 9 | (pairs.take(starts) * 0x9E3779B1 >> 24) & 0x1FE
    ).astype(np.int32)
    padded_priority = np.zeros(len(pairs) + 2, np.int32)
    priority = padded_priority[1:-1]
    priority[positions] = np.repeat(rank, counts)
    priority[::2] |= 1
    local_maxima = np.flatnonzero(
        ((priority > padded_priority[:-2]) & (priority > padded_priority[2:])).take(
            positions
        )
    )
    replacement_counts = np.diff(
        np.searchsorted(local_maxima, counts_to_offsets(counts))
    )
    meets_min_count = replacement_counts >= MIN_PAIR_COUNT
    return (
        positions.take(local_maxima[np.repeat(meets_min_count, replacement_counts)]),
        replacement_counts[meets_min_count],
    )


def _sort_adjacent_pairs(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each adjacent pair as an integer and return the sorted pairs with their original positions."""
    pairs = np.multiply(symbols[:-1], alphabet_size, dtype=np.int64)
    pairs += symbols[1:]
    position_bits = len(pairs).bit_length()
    if alphabet_size**2 << position_bits >= 2**63:
        positions = np.argsort(pairs, kind="stable")
        return pairs[positions], positions
    # Packing the position into the low bits and sorting is several times faster than ``argsort``.
    pairs <<= position_bits
    pairs |= np.arange(len(pairs))
    pairs.sort()
    positions = pairs & (2**position_bits - 1)
    pairs >>= position_bits
    return pairs, positions
