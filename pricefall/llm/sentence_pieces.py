"""SentencePiece encoding by suffix-array matching, and decoding. Neither needs a shuffle.

A task concatenates the words of its batch that it has not met lately, and indexes that text with a suffix
array. A binary search for every piece gives the range of its occurrences; these are the edges of a lattice,
which are sorted by position and relaxed.

A unigram model takes the path with the best score. The scores of a BPE model are merge ranks, whose sum
means nothing. Its encoding is the one path on which every two neighbours would also stay apart on their
own, so there an edge relaxes its end if it may follow the piece that ends at its start. Either way the ids
are those of the SentencePiece library, which is used only to read the model and to normalise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricefall.llm.arrays import (
    to_code_points,
    build_list_array,
    counts_to_offsets,
    places,
    to_python_strings,
    iter_batch_ranges,
    iter_text_slices,
)
from pricefall.llm.piece_model import SPACE, PieceModel
from pricefall.llm.runtime import apply_arrow_udf, sanitize_text
from pricefall.llm.suffix_array import Patterns
from pricefall.llm.tokenizer import WordCache, encode_by_word

_IDS_PER_BATCH = 2**20

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the pieces of each text without start and end marks. A null or empty text has none.

    ``round_trip`` says whether the ids decode to the very text. The task that encodes a slice checks that at
    once, since a second Python step would need workers and batches of its own.
    """

    def encode(texts: pa.Array) -> Iterator[pa.StructArray]:
        codec = _load_codec(model_path)
        texts = texts.cast(pa.string())
        for ids, part in zip(codec.encode(texts), iter_text_slices(texts)):
            same = pc.equal(pa.concat_arrays(list(codec.decode(ids))), part)
            yield pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"])

    encoded = apply_arrow_udf(
        docs.sparkSession, sanitize_text(), encode, "ids array<int>, round_trip boolean"
    )
    return docs.withColumns(
        {"ids": encoded["ids"], "round_trip": encoded["round_trip"]}
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``; empty if that is null or empty.

    Control ids give nothing, nulls and ids outside the vocabulary are unknown, and bytes that are not UTF-8
    become U+FFFD. As in SentencePiece itself, a ``▁`` of the original text comes back as a space.
    """
    text = apply_arrow_udf(
        encoded.sparkSession,
        col("ids"),
        lambda ids: _load_codec(model_path).decode(ids),
        "string",
    )
    return encoded.withColumn("decoded", text)


class PieceCodec:
    """Encodes and decodes batches inside a task."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._words = model, WordCache(self._encode_words)
        spellings = [model.pieces[piece] for piece in model.normal]
        self._patterns = Patterns(spellings)
        self._words_are_independent = not any(
            SPACE in spelling.lstrip(SPACE) for spelling in spellings
        )
        # Each piece's bytes, and then the same as the first piece of a text, which loses the added space.
        opening = [
            surface[1:] if model.adds_space and piece.startswith(SPACE) else surface
            for piece, surface in zip(model.pieces, model.surfaces)
        ]
        self._surfaces = pa.array(model.surfaces + opening, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of texts without nulls, a slice at a time."""
        normalised = (
            pa.array(map(self._model.normalize, to_python_strings(part)), pa.string())
            for part in iter_text_slices(texts)
        )
        return encode_by_word(normalised, self._word_starts, self._words.ids)

    def decode(self, rows: pa.ListArray) -> Iterator[pa.StringArray]:
        """The texts of lists of ids, a slice at a time."""
        counts = pc.list_value_length(rows).fill_null(0).to_numpy()
        for start, stop in iter_batch_ranges(counts, _IDS_PER_BATCH):
            ids = rows[start:stop].flatten().fill_null(-1).to_numpy()
            offsets = counts_to_offsets(counts[start:stop])
            ids = np.where(
                (ids >= 0) & (ids < len(self._is_visible)), ids, self._model.unknown
            )
            visible = self._is_visible[ids]
            ids = ids[visible]
            offsets = counts_to_offsets(visible)[offsets]
            ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._is_visible)
            joined = pc.binary_join(
                build_list_array(self._surfaces.take(ids), offsets), b""
            )
            yield pa.array(
                [text.decode(errors="replace") for text in to_python_strings(joined)],
                pa.string(),
            )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """The byte positions at which a run of spaces begins, if no piece can reach across such a place."""
        if not self._words_are_independent:
            return np.empty(0, np.int64)
        first, second, third = SPACE.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return spaces[np.diff(spaces, prepend=-4) > 3]

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        points, offsets = to_code_points(words)
        starts, pieces = self._edges(points, offsets)
        ends = starts + self._model.lengths[pieces]
        # Every path passes the positions that no edge spans, so the stretches between them are relaxed side by side.
        spanning = np.bincount(starts + 1, minlength=len(points) + 1) - np.bincount(
            ends, minlength=len(points) + 1
        )
        is_joint = np.cumsum(spanning) == 0
        last_piece = self._relax(
            starts, ends, pieces, places(np.diff(np.flatnonzero(is_joint)))
        )
        on_path = is_joint.copy()
        at = np.flatnonzero(is_joint)[1:]
        while len(at):
            at = at - self._model.lengths[last_piece[at]]
            at = at[~is_joint[at]]
            on_path[at] = True
        path = np.flatnonzero(on_path)
        return self._spell_unknowns(
            last_piece[path[1:]], points[path[:-1]], np.searchsorted(path, offsets)
        )

    def _edges(
        self, points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The start and id of every occurrence of a piece, and an unknown piece for each character that is none."""
        starts, found = self._patterns.occurrences(points, offsets)
        pieces = self._model.normal[found]
        known = np.zeros(len(points), bool)
        known[starts[self._model.lengths[pieces] == 1]] = True
        unknown = np.flatnonzero(~known)
        return np.append(starts, unknown), np.append(
            pieces, np.full(len(unknown), self._model.unknown)
        )

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """The last piece of the best path to each position. ``depths`` counts positions from the last joint."""
        last_piece = np.full(len(depths) + 1, self._model.unknown, np.int32)
        best = np.full(len(depths) + 1, -np.inf)
        edge_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        by_position = np.argsort(edge_depths, kind="stable")
        starts = starts[by_position]
        ends = ends[by_position]
        pieces = pieces[by_position]
        for depth, (first, last) in enumerate(
            pairwise(counts_to_offsets(np.bincount(edge_depths)))
        ):
            start = starts[first:last]
            end = ends[first:last]
            piece = pieces[first:last]
            if self._model.merges_pairs:
                before = (
                    last_piece[start]
                    if depth
                    else np.full(len(piece), self._model.unknown)
                )
                better = self._model.may_follow(before, piece)
            else:
                score = (best[start] if depth else 0) + self._model.scores[piece]
                better = score > best[end]
                best[end[better]] = score[better]
            last_piece[end[better]] = piece[better]
        return last_piece

    def _spell_unknowns(
        self, ids: np.ndarray, first_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Spell unknown characters in bytes or, if the model has none, leave one unknown id for a run of them."""
        unknown = ids == self._model.unknown
        if self._model.byte_ids is None:
            copies = ~(unknown & np.roll(unknown, 1))
            copies[offsets[:-1]] = True
            return build_list_array(ids[copies], counts_to_offsets(copies)[offsets])
        copies = np.ones(len(ids), np.int64)
        copies[unknown] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, first_points[unknown], "right"
        )
        spelled = np.frombuffer(
            first_points[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, copies)
        ids[ids == self._model.unknown] = self._model.byte_ids[spelled]
        return build_list_array(ids, counts_to_offsets(copies)[offsets])


@cache
def _load_codec(path: str) -> PieceCodec:
    return PieceCodec(PieceModel(path))
