"""Vectorized helpers that process text and list batches as flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21

# Each row counts as at least this many bytes, which also caps the number of rows per slice.
_MIN_ROW_BYTES = 1024


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets plus a final end offset: ``[2, 3] -> [0, 2, 5]``."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to: ``[2, 3] -> [0, 0, 1, 1, 1]``."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run: ``[2, 3] -> [0, 1, 0, 1, 2]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array; the inverse of :func:`build_list_array`."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def build_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow string or binary array from a data buffer and byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def flatten_strings(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array with no nulls; the inverse of :func:`build_string_array`."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list:
    """Convert an array to a Python list; equivalent to ``to_pylist`` but several times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offsets into them."""
    code_points = np.frombuffer(
        flatten_strings(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, counts_to_offsets(pc.utf8_length(texts).to_numpy())


def hash_strings(texts: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(texts.view(pa.binary()))),
        np.uint64,
        len(texts),
    )


def iter_batch_ranges(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Iterate over contiguous row ranges, each with a total weight of at most ``limit`` plus one row's weight."""
    starts, _ = find_runs(counts_to_offsets(weights)[:-1] // limit)
    return pairwise([*starts.tolist(), len(weights)])


def iter_text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Split a batch of texts into slices of about ``SLICE_BYTES`` to bound per-task memory usage."""
    texts = texts.cast(pa.string())
    weights = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    return (
        texts[start:stop] for start, stop in iter_batch_ranges(weights, SLICE_BYTES)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: the vocabulary, each token's vocabulary index and the token count per text."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.diff(counts_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]),
        )

    def texts(self) -> pa.StringArray:
        """Rebuild each text by joining its tokens with single spaces."""
        return pc.binary_join(
            build_list_array(
                self.vocabulary.take(self.codes), counts_to_offsets(self.counts)
            ),
            " ",
        )
