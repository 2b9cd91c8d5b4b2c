"""Deobfuscate leetspeak, inserted separators and repeated characters with noisy-channel decoding.

Each character has a few candidate decodings: itself, a homoglyph substitution, or deletion if it repeats the
previous character or separates letters. A candidate's cost is its channel cost plus its surprisal under a
character language model fitted on the whole corpus. The Viterbi algorithm finds the lowest-cost lattice path.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefall.llm.arrays import (
    TokenizedTexts,
    to_code_points,
    counts_to_offsets,
    counts_to_parent_indices,
    places,
    iter_batch_ranges,
    find_runs,
    build_string_array,
)
from pricefall.llm.runtime import apply_text_udf, aggregate_text_partitions

# Maps each character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}

# Channel cost in nats of each obfuscation type, relative to leaving the character unchanged.
HOMOGLYPH_COST = 1.5
DOUBLING_COST = 6.0
ELONGATION_COST = 0.5
SPLITTING_COST = 8.0

# Negative because a gap between single letters is far more likely to be inside a word than at a word boundary.
SPELLING_OUT_COST = -4.0

# The language model treats all punctuation as a word boundary, so the channel model penalises rare punctuation.
RARE_PUNCTUATION = "@$+€"

# Mean surprisal per symbol, in nats, above which a word is treated as a possible word fragment.
FRAGMENT_SURPRISAL = 3.0

# Model alphabet: word boundary, a to z, one symbol for all digits, and eight buckets for all other letters.
_BOUNDARY = 0
_DIGIT = 27
_OTHER_LETTERS = 28
_SYMBOLS = 36
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)

# Candidates per character: the original, two homoglyph substitutions, and deletion.
_READINGS, _SKIP = 4, 3
_NO_CHARACTER = 0xFFFFFFFF

# Longer ambiguous spans are decoded in consecutive windows of this many characters.
_WINDOW = 512
_CHARACTERS_PER_BATCH = 2**17


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model storing each symbol's surprisal in nats, given the previous three in the same word."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on the n-grams of all documents. Each task fills a fixed-size count table and emits it once."""

        def count_partition_ngrams(batches: Iterable[pa.StringArray]) -> pa.RecordBatch:
            counts = count_ngrams(batches)
            return pa.record_batch(
                {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = aggregate_text_partitions(
            docs, count_partition_ngrams, "gram long, count long"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls.from_counts(counts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from n-gram counts, interpolating all orders with Witten-Bell smoothing."""
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            num_continuations = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            probs = (order_counts + num_continuations * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + num_continuations
            )
        costs = -np.log(probs, dtype=np.float32).ravel()
        costs[_BOUNDARY] = 0
        return cls(costs)

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Return the most likely decoding of each text, containing only lowercase letters, digits and spaces."""
        phrases = self._join_fragments(TokenizedTexts.of(pc.utf8_lower(texts)))
        return TokenizedTexts(
            self._decode(phrases.vocabulary), phrases.codes, phrases.counts
        ).texts()

    def _join_fragments(self, words: TokenizedTexts) -> TokenizedTexts:
        """Merge words with ambiguous boundaries into one lattice. Every other distinct word is decoded only once."""
        code_points, offsets = _to_spaced_code_points(words.vocabulary)
        symbols = _get_character_tables().symbols[code_points]
        surprisal = np.add.reduceat(self.costs[_encode_ngrams(symbols)], offsets[:-1])
        letter_counts = np.add.reduceat(
            symbols != _BOUNDARY, offsets[:-1], dtype=np.int64
        )
        is_fragment = (surprisal > FRAGMENT_SURPRISAL * (letter_counts + 1))[
            words.codes
        ]
        is_single_char = (letter_counts <= 1)[words.codes]
        text_offsets = counts_to_offsets(words.counts)
        is_phrase_start = np.ones(len(words.codes) + 1, bool)
        is_phrase_start[1:-1] = ~(
            is_fragment[:-1]
            | is_fragment[1:]
            | is_single_char[:-1] & is_single_char[1:]
        )
        is_phrase_start[text_offsets] = True
        starts = np.flatnonzero(is_phrase_start)
        sizes = np.diff(starts)
        merged_phrases = TokenizedTexts(
            words.vocabulary, words.codes[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        ).texts()
        codes = words.codes[starts[:-1]]
        codes[sizes > 1] = len(words.vocabulary) + np.arange(len(merged_phrases))
        return TokenizedTexts(
            pa.concat_arrays([words.vocabulary, merged_phrases]),
            codes,
            np.diff(np.searchsorted(starts, text_offsets)),
        )

    def _decode(self, phrases: pa.StringArray) -> pa.StringArray:
        """Decode phrases. Only those with multiple candidates and a letter use a lattice, so numbers are preserved."""
        tables = _get_character_tables()
        code_points, offsets = _to_spaced_code_points(phrases)
        sizes = np.diff(offsets)
        deletion_costs = _compute_deletion_costs(code_points, offsets)
        is_ambiguous = np.logical_or.reduceat(
            np.isfinite(deletion_costs) | tables.has_look_alike[code_points],
            offsets[:-1],
        )
        is_ambiguous &= np.logical_or.reduceat(
            tables.is_letter[code_points], offsets[:-1]
        )
        ambiguous_positions = np.flatnonzero(np.repeat(is_ambiguous, sizes))
        is_lattice_start = places(sizes[is_ambiguous]) % _WINDOW == 0
        lattice_offsets = np.append(
            np.flatnonzero(is_lattice_start), len(ambiguous_positions)
        )
        code_points = code_points.copy()
        for start, stop in iter_batch_ranges(
            np.diff(lattice_offsets), _CHARACTERS_PER_BATCH
        ):
            batch_slice = slice(lattice_offsets[start], lattice_offsets[stop])
            positions = ambiguous_positions[batch_slice]
            code_points[positions] = self._likeliest(
                code_points[positions],
                deletion_costs[positions],
                is_lattice_start[batch_slice],
            )
        keep_mask = code_points != _NO_CHARACTER
        code_points = code_points[keep_mask]
        offsets = counts_to_offsets(keep_mask)[offsets]
        code_points[tables.symbols[code_points] == _BOUNDARY] = ord(" ")
        # Delimit phrases with newlines so their offsets can be recovered after UTF-8 encoding.
        code_points[offsets[1:] - 1] = ord("\n")
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        return pc.ascii_trim_whitespace(
            build_string_array(
                data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)
            )
        )

    def _likeliest(
        self,
        code_points: np.ndarray,
        deletion_costs: np.ndarray,
        is_lattice_start: np.ndarray,
    ) -> np.ndarray:
        """Return the decoded code point for each character, or ``_NO_CHARACTER`` if it is deleted."""
        candidates = np.zeros((len(code_points), _READINGS), np.uint32)
        candidates[:, 0], candidates[:, 1:_SKIP] = (
            code_points,
            _get_character_tables().look_alikes[code_points],
        )
        channel_costs = np.where(
            candidates > 0, np.float32(HOMOGLYPH_COST), np.float32(np.inf)
        )
        channel_costs[:, 0], channel_costs[:, _SKIP] = (
            HOMOGLYPH_COST * np.isin(code_points, [*map(ord, RARE_PUNCTUATION)]),
            deletion_costs,
        )
        best_path = self._viterbi(
            _get_character_tables().symbols[candidates], channel_costs, is_lattice_start
        )
        candidates[:, _SKIP] = _NO_CHARACTER
        return candidates[np.arange(len(code_points)), best_path]

    def _viterbi(
        self,
        symbols: np.ndarray,
        channel_costs: np.ndarray,
        is_lattice_start: np.ndarray,
    ) -> np.ndarray:
        """Return the candidate indices on the lowest-cost path. Each step advances all lattices by one character."""
        is_lattice_end = np.roll(is_lattice_start, -1)
        positions = np.flatnonzero(is_lattice_start)
        context = np.zeros(len(positions), np.int64)
        cost = np.zeros(len(positions), np.float32)
        backpointers = []
        while len(positions):
            parent, candidate = np.nonzero(np.isfinite(channel_costs[positions]))
            positions = positions[parent]
            context = context[parent]
            symbol = symbols[positions, candidate]
            is_deleted = candidate == _SKIP
            ngram = context * _SYMBOLS + symbol
            cost = (
                cost[parent]
                + channel_costs[positions, candidate]
                + np.where(is_deleted, 0, self.costs[ngram])
            )
            context = (
                np.where(
                    is_deleted, context, ngram % _NUM_CONTEXTS * (symbol != _BOUNDARY)
                )
                * ~is_lattice_end[positions]
            )
            best = _argmin_by_state(positions * _NUM_CONTEXTS + context, cost)
            backpointers.append((positions[best], candidate[best], parent[best]))
            active = best[~is_lattice_end[positions[best]]]
            positions = positions[active] + 1
            context = context[active]
            cost = cost[active]
        best_path = np.zeros(len(symbols), np.int64)
        parents = np.empty(0, np.int64)
        for positions, candidate, parent in reversed(backpointers):
            on_path = np.append(
                np.flatnonzero(~is_lattice_end[positions])[parents],
                np.flatnonzero(is_lattice_end[positions]),
            )
            best_path[positions[on_path]], parents = candidate[on_path], parent[on_path]
        return best_path


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the lowercase words of each text's most likely decoding (empty for null text)."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    restored = apply_text_udf(
        docs.sparkSession,
        lambda texts: TokenizedTexts.of(broadcast_model.value.restore(texts)).texts(),
        "string",
    )
    return docs.withColumn("restored", restored)


def count_ngrams(batches: Iterable[pa.StringArray]) -> np.ndarray:
    """Count the occurrences of each symbol n-gram in the texts."""
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    for texts in batches:
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        code_points, offsets = _to_spaced_code_points(words.vocabulary)
        np.add.at(
            counts,
            _encode_ngrams(_get_character_tables().symbols[code_points]),
            np.repeat(np.bincount(words.codes), np.diff(offsets)),
        )
    # Ignore consecutive boundaries, which carry no information about words.
    counts[_BOUNDARY] = 0
    return counts


class _CharacterTables:
    """Lookup tables giving each code point's model symbol, its homoglyphs, and whether it can be part of a word."""

    def __init__(self) -> None:
        code_points = np.arange(0x110000, dtype=np.uint32)
        bucket_symbols = _OTHER_LETTERS + code_points % (_SYMBOLS - _OTHER_LETTERS)
        self.is_letter = np.strings.isalpha(code_points.view("U1"))
        self.symbols = np.where(self.is_letter, bucket_symbols, _BOUNDARY).astype(
            np.uint8
        )
        self.symbols[list(string.ascii_lowercase.encode())] = np.arange(1, _DIGIT)
        self.symbols[list(string.digits.encode())] = _DIGIT
        self.look_alikes = np.zeros((len(code_points), _SKIP - 1), np.uint8)
        for character, letters in HOMOGLYPHS.items():
            self.look_alikes[ord(character), : len(letters)] = list(letters.encode())
        self.has_look_alike = self.look_alikes[:, 0] > 0
        self.is_solid = self.has_look_alike | (self.symbols != _BOUNDARY)


_get_character_tables = cache(_CharacterTables)


def _to_spaced_code_points(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each word and return the code points and word offsets."""
    return to_code_points(pc.binary_join_element_wise(words, "", " "))


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return the id of the n-gram ending at each symbol, truncating the context at word boundaries."""
    padded = np.append(np.zeros(_NGRAM_ORDER, np.int32), symbols)
    ngrams = padded[_NGRAM_ORDER:].copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = padded[_NGRAM_ORDER - lag : -lag]
        in_word &= lagged_symbols != _BOUNDARY
        ngrams += lagged_symbols * in_word * _SYMBOLS**lag
    return ngrams


def _compute_deletion_costs(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the channel cost of deleting each character, or infinity where deletion is not allowed."""
    costs = np.full(len(code_points), np.inf, np.float32)
    is_word_char = _get_character_tables().is_solid[code_points]
    is_repeat = is_word_char & (code_points == np.roll(code_points, 1))
    costs[is_repeat] = DOUBLING_COST
    costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        ELONGATION_COST
    )
    # A gap separates two runs of word characters within the same phrase.
    run_boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts = run_boundaries[::2]
    stops = run_boundaries[1::2]
    phrase_ids = np.searchsorted(offsets, starts, "right")
    is_single_char = stops - starts == 1
    gaps = np.flatnonzero(phrase_ids[:-1] == phrase_ids[1:])
    widths = starts[gaps + 1] - stops[gaps]
    gap_costs = np.where(
        is_single_char[gaps] & is_single_char[gaps + 1],
        SPELLING_OUT_COST,
        SPLITTING_COST,
    )
    costs[np.repeat(stops[gaps], widths) + places(widths)] = np.repeat(
        gap_costs / widths, widths
    )
    return costs


def _argmin_by_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct state, breaking ties by first occurrence."""
    order = np.argsort(states, kind="stable")
    starts, sizes = find_runs(states[order])
    min_indices = np.flatnonzero(
        costs[order] == np.repeat(np.minimum.reduceat(costs[order], starts), sizes)
    )
    return order[
        min_indices[find_runs(counts_to_parent_indices(sizes)[min_indices])[0]]
    ]
