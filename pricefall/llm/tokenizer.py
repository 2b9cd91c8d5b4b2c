"""Text tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricefall.llm.arrays import (
    flatten_lists,
    flatten_strings,
    build_list_array,
    counts_to_offsets,
    to_python_strings,
    iter_batch_ranges,
    iter_text_slices,
    build_string_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Batch size in bytes for encoding distinct words.
_VOCABULARY_BYTES = 2**18

_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PLAIN_WORDS_PER_CALL = 64

# Maximum total size in bytes of the recently used words in an encoder's cache.
_WORD_CACHE_BYTES = 2**22

# The word-by-word fast path is enabled only if it matches whole-text encoding on this probe.
_PROBE_TEXT = " It's  THE word,\n\n not (a) Word.\n'll we?! x=1 23 456 \t é́   ΟΔΟΣ. 中文 of the end.. don't a≮  "


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Bytes that can start a Unicode whitespace character in UTF-8.
_POSSIBLE_SPACE_MASK = _build_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_LATIN_LETTER_END_MASK = _build_byte_mask(
    letter.encode()[1] for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation.encode())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file, required on every executor. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(f"Name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}.")
    return os.path.join(directory, name)


def encode_by_word(
    text_slices: Iterable[pa.StringArray],
    find_splits: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.StringArray], pa.ListArray],
) -> Iterator[pa.ListArray]:
    """Split texts at the byte offsets from ``find_splits``, encode the distinct words and yield token ids per slice."""
    words, word_offsets_by_slice = [], []
    for texts in text_slices:
        data, offsets = flatten_strings(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = is_start[find_splits(data)] = True
        starts = np.flatnonzero(is_start)
        words.append(build_string_array(data, starts))
        word_offsets_by_slice.append(np.searchsorted(starts, offsets))
    slice_offsets = counts_to_offsets([len(chunk) for chunk in words])
    dict_encoded = (
        pa.chunked_array(words, pa.string()).dictionary_encode().combine_chunks()
    )
    words.clear()
    ids_by_word = encode(dict_encoded.dictionary)
    for (start, stop), word_offsets in zip(
        pairwise(slice_offsets), word_offsets_by_slice
    ):
        ids, offsets = flatten_lists(ids_by_word.take(dict_encoded.indices[start:stop]))
        yield build_list_array(ids, offsets[word_offsets])


def encode_in_batches(
    encode: Callable[[pa.StringArray], pa.ListArray], words: pa.StringArray
) -> pa.ListArray:
    """Apply ``encode`` to ``words`` in batches of bounded byte size."""
    batch_ranges = iter_batch_ranges(
        pc.binary_length(words).to_numpy(), _VOCABULARY_BYTES
    )
    return pa.chunked_array(
        [encode(words[start:stop]) for start, stop in batch_ranges],
        pa.list_(pa.int32()),
    ).combine_chunks()


class WordCache:
    """An LRU cache of token ids by word, so that a worker encodes frequent words only once."""

    def __init__(self, encode: Callable[[pa.StringArray], pa.ListArray]) -> None:
        self._encode = encode
        self._known = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def ids(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        input_indices = (
            pc.index_in(self._known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_ids = encode_in_batches(self._encode, words.filter(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(input_indices) + np.arange(len(new_ids))
        ids = pa.concat_arrays([*self._known["ids"].chunks, new_ids]).take(
            cache_indices
        )
        entries = pa.concat_tables(
            [
                pa.table({"word": words, "ids": ids}),
                self._known.filter(input_indices < 0),
            ]
        )
        cumulative_bytes = np.cumsum(pc.binary_length(entries["word"]).to_numpy())
        self._known = entries.slice(
            0, np.searchsorted(cumulative_bytes, _WORD_CACHE_BYTES)
        ).combine_chunks()
        return ids


def tokenize_documents(
    path: str, batch: pa.RecordBatch, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(doc_ids, token_ids, offsets)`` for each slice of documents, appending ``end_id`` to every document."""
    row_offset = 0
    for encoded in _load_encoder(path).encode(batch["text"]):
        ids, offsets = flatten_lists(encoded)
        terminated_ids = np.insert(ids.astype(ID_TYPE), offsets[1:], end_id)
        yield batch["doc_id"].slice(
            row_offset, len(encoded)
        ), terminated_ids, offsets + np.arange(len(offsets))
        row_offset += len(encoded)


class TextEncoder:
    """Encodes text with a ``tokenizers`` model, adding no special tokens and treating any in the input as plain text.

    Most tokenizers never merge across the start of a word or its trailing punctuation, so texts are split there.
    If splitting changes the encoding of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Plain words need no regex pre-tokenization if the vocabulary never merges a letter with a following space.
        self._line_tokenizer = tokenizer
        if (
            isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and tokenizer.normalizer is None
        ):
            self._line_tokenizer = Tokenizer(tokenizer.model)
            self._line_tokenizer.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )
        self._words = WordCache(self._together)
        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        # Flag tokens that end a word, or that start one if the vocabulary uses a leading-space marker instead.
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marks_word[token_id] = (
                token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            )
        probe = pa.array([_PROBE_TEXT, _PROBE_TEXT.strip()])
        self._ignores_case = self._each(probe).equals(self._each(pc.ascii_lower(probe)))
        self.by_word = self._each(probe).equals(next(self._cut_at_spaces(probe)))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode non-null texts, yielding token ids one slice at a time."""
        return (
            self._cut_at_spaces(texts)
            if self.by_word
            else (
                encode_in_batches(self._each, text_slice)
                for text_slice in iter_text_slices(texts)
            )
        )

    def _cut_at_spaces(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        def find_word_starts(data: np.ndarray) -> np.ndarray:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            return spaces[~_POSSIBLE_SPACE_MASK[data[spaces + 1]]]

        return encode_by_word(
            iter_text_slices(texts), find_word_starts, self._cut_at_punctuation
        )

    def _cut_at_punctuation(self, words: pa.StringArray) -> pa.ListArray:
        def find_trailing_punctuation(data: np.ndarray) -> np.ndarray:
            candidates = np.flatnonzero(_PUNCTUATION_MASK[data[1:]])
            return (
                candidates[
                    _LETTER_MASK[data[candidates]]
                    | _LATIN_LETTER_END_MASK[data[candidates]]
                    & (data[candidates - 1] == 0xC3)
                ]
                + 1
            )

        words = pc.ascii_lower(words) if self._ignores_case else words
        return next(encode_by_word([words], find_trailing_punctuation, self._words.ids))

    def _together(self, words: pa.StringArray) -> pa.ListArray:
        """Encode many plain words per tokenizer call, which halves the runtime, then split the ids at word boundaries."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        lines = map(
            "".join,
            batched(to_python_strings(words.filter(is_plain)), _PLAIN_WORDS_PER_CALL),
        )
        ids = np.fromiter(
            chain.from_iterable(
                _encode_texts(self._line_tokenizer, [line])[0] for line in lines
            ),
            np.int32,
        )
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != is_plain.sum():
            return self._each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )
        combined_ids = pa.concat_arrays(
            [build_list_array(ids, offsets), self._each(words.filter(~is_plain))]
        )
        return combined_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(boundaries) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _each(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            _encode_texts(self._tokenizer, to_python_strings(texts)),
            pa.list_(pa.int32()),
        )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@cache
def _load_encoder(path: str) -> TextEncoder:
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(Tokenizer.from_file(path))
