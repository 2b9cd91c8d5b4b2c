"""Load a SentencePiece vocabulary and check which pieces can be adjacent under byte-pair encoding (BPE)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import inf

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Protobuf field numbers and enum values of the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX = 3, 3, 24, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# Subtracted from the lowest piece score to score an unknown character.
_UNKNOWN_PENALTY = 10

# Number of slots (a prime) in the cache of piece-pair compatibility results.
_CACHE_SLOTS = 2_097_143


class PieceModel:
    """The pieces, scores and normaliser of a unigram or BPE model file without user-defined pieces."""

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        fields = list(_fields(processor.serialized_model_proto()))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        types = [
            dict(_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for field_number, piece in fields
            if field_number == _PIECES
        ]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported_types = set(types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        if (
            model_type not in (_UNIGRAM, _BPE)
            or unsupported_types
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                f"{path} must be a unigram or BPE model with leading spaces and no user-defined pieces."
            )
        self.normalize = processor.normalize
        self.merges_pairs = model_type == _BPE
        self.adds_space = bool(normalizer.get(_DUMMY_PREFIX, True))
        self.unknown = processor.unk_id()
        self.pieces = [
            processor.id_to_piece(piece_id) for piece_id in range(len(types))
        ]
        is_normal = np.equal(types, _NORMAL)
        self.normal = np.flatnonzero(is_normal).astype(np.int32)
        self.lengths = np.where(
            is_normal, [len(piece) for piece in self.pieces], 1
        ).astype(np.int32)
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(types))]
        )
        self.scores[self.unknown] = self.scores[self.normal].min() - _UNKNOWN_PENALTY
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = np.array(byte_ids, np.int32) if _BYTE in types else None
        self.surfaces = [
            _piece_to_bytes(piece, piece_type)
            for piece, piece_type in zip(self.pieces, types)
        ]
        self._score_of = {
            self.pieces[piece_id]: float(self.scores[piece_id])
            for piece_id in self.normal
        }
        self._merges = cache(self._trace_merges)
        self._verdicts = np.full(_CACHE_SLOTS, -1, np.int64)

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as that pair. Nothing merges with ``unknown``."""
        pair_keys = left_ids.astype(np.int64) * len(self.pieces) + right_ids
        cache_entries = self._verdicts[pair_keys % _CACHE_SLOTS]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_compatible = [
                self._stay_apart(*divmod(key, len(self.pieces)))
                for key in unique_keys.tolist()
            ]
            self._verdicts[unique_keys % _CACHE_SLOTS] = new_entries = (
                unique_keys << 1 | is_compatible
            )
            cache_entries[misses] = new_entries[inverse]
        return cache_entries & 1 == 1

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges, highest score first, and check that no merge crosses their boundary."""
        if right_id == self.unknown:
            return True
        if not (right_merges := self._merges(right_id)):
            return False
        if left_id == self.unknown:
            return True
        left_merges = self._merges(left_id)
        left_step = 0
        right_step = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_merges[left_step],
                right_merges[right_step],
            )
            boundary_score = self._score_of.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _trace_merges(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) per merge step, or [] if BPE cannot build the piece."""
        symbols, steps = list(self.pieces[piece_id]), []
        while True:
            scores = [
                self._score_of.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return steps if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    """Decode a piece to bytes."""
    if piece_type == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {_NORMAL: piece.replace(SPACE, " "), _UNKNOWN: " ⁇ ", _CONTROL: ""}[
        piece_type
    ].encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and raw value. Needed because SentencePiece does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
