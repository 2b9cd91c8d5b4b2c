"""Joins, filters and deduplication that stay balanced under heavy key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum number of hot keys to broadcast, and the minimum row count for a key to be considered hot.
MAX_HOT_KEYS = 50_000
HOT_KEY_ROW_THRESHOLD = 256

# Size of the bitmap filter in 64-bit words, regardless of how many ids it holds.
SIEVE_WORDS = 2**20


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow, materialized lookup table with one row per key and its row count in ``count_col``.

    The hottest keys use a bounded broadcast join, so their rows are not shuffled. The remaining keys are shuffled,
    and each has at most ``HOT_KEY_ROW_THRESHOLD`` rows or ``1 / MAX_HOT_KEYS`` of all rows, whichever is larger.
    """
    hot_keys_df = broadcast(
        lookup_df.where(col(count_col) >= HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )
    return (
        rows.join(hot_keys_df, key, "left_anti")
        .join(lookup_df, key, how)
        .unionByName(rows.join(hot_keys_df, key))
    )


def split_by_bitmap_filter(
    rows: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, by whether their integer ``key`` may be in ``keys_df`` or cannot be.

    Keys are hashed into a fixed-size bitmap. As it fills up, the first DataFrame contains more false positives.
    This affects performance but not correctness, because callers follow up with an exact check.
    """

    def get_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(df[key].cast("long"))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS)), bit_mask

    word_index, bit_mask = get_word_and_mask(keys_df)
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = get_word_and_mask(rows)
    is_bit_set = (word_index == bitmap_df["word"]) & (
        bit_mask.bitwiseAND(bitmap_df["bits"]) != 0
    )
    return rows.join(bitmap_df, is_bit_set, "left_semi"), rows.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def get_first_document_per_key(docs: DataFrame, **keys: Column) -> DataFrame:
    """Deduplicate by ``keys``, returning the keys and the row with the smallest id as a ``document`` struct.

    Null ids sort last, and ties are broken by a hash of the whole row. Rows are pre-aggregated before the shuffle.
    """
    keyed_df = docs.select(
        struct("*").alias("document"), *(key.alias(name) for name, key in keys.items())
    )
    sort_key = (
        "struct(document.doc_id IS NULL, document.doc_id, md5(to_json(document)))"
    )
    return keyed_df.groupBy(*keys).agg(
        expr(f"min_by(document, {sort_key}) AS document")
    )
