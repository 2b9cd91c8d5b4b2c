"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Texts are compared after collapsing each run of ASCII whitespace to one space, without trimming.
Only hashes are shuffled for the full corpus. A text is shuffled only if its hash may be duplicated, and
duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    unhex,
)

from pricefall.llm.runtime import Materializer, work_tables
from pricefall.llm.skew import (
    get_first_document_per_key,
    skew_join,
    split_by_bitmap_filter,
)
from pricefall.sources.scratch import materialize

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def hash128(text: Column) -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = hash128
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` per input row.

    Exactly one row per group is kept, even if that row is repeated: the one with the smallest id, nulls last.
    Null and empty texts form one group. Distinct texts whose ``content_hash`` values collide are assigned
    to separate groups.
    """
    normalised = docs.select("doc_id", _normalise_text().alias("body"))
    hashed = normalised.withColumns(
        {"content": content_hash(col("body")), "text_sha256": sha2("body", 256)}
    )
    with work_tables(docs.sparkSession) as materialize_temp:
        marked = materialize(_mark_duplicates(hashed.drop("body"), materialize_temp))
        candidates, _ = split_by_bitmap_filter(hashed, marked.where("group_size > 1"))
        collisions = materialize(_find_hash_collisions(candidates))
        if not collisions.isEmpty():
            resolved = _resolve_hash_collisions(
                candidates.join(collisions, "content", "left_semi"), materialize_temp
            )
            marked = marked.join(collisions, "content", "left_anti").drop("content")
            marked = marked.unionByName(
                materialize(
                    _mark_duplicates(resolved, materialize_temp).drop("content")
                )
            )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = hash128
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns and the original text."""
    hash_col = content_hash(_normalise_text())
    with work_tables(docs.sparkSession) as materialize_temp:
        marked = _mark_duplicates(
            docs.select("doc_id", hash_col.alias("content")), materialize_temp
        )
        candidate_ids = materialize(marked.where("group_size > 1").select("doc_id"))
    candidates, unique_docs = split_by_bitmap_filter(docs, candidate_ids)
    return unique_docs.union(
        get_first_document_per_key(
            candidates, content=hash_col, body=_normalise_text()
        ).select("document.*")
    )


def _normalise_text() -> Column:
    return regexp_replace(
        coalesce(col("text"), lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def _mark_duplicates(df: DataFrame, materialize_temp: Materializer) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns, using ``content`` as the deduplication key."""
    with_row_ids = materialize_temp(df.withColumn("row", monotonically_increasing_id()))
    groups = with_row_ids.groupBy("content").agg(
        expr("min(doc_id) AS keep_id"),
        expr("count(*) AS group_size"),
        expr("min_by(row, struct(doc_id IS NULL, doc_id, row)) AS kept_row"),
    )
    joined = skew_join(with_row_ids, materialize_temp(groups), "content", "group_size")
    return joined.withColumn("kept", expr("row = kept_row")).drop("row", "kept_row")


def _find_hash_collisions(texts: DataFrame) -> DataFrame:
    """Return the hashes shared by more than one distinct text."""
    return (
        texts.select("content", "body")
        .distinct()
        .groupBy("content")
        .count()
        .where("count > 1")
        .select("content")
    )


def _resolve_hash_collisions(
    texts: DataFrame, materialize_temp: Materializer, num_salts: int = 64
) -> DataFrame:
    """Replace ``content`` with an id per distinct text. Uses a salted join, as texts may be too large to broadcast."""
    distinct_texts = materialize_temp(
        texts.select("body")
        .distinct()
        .withColumn("content", monotonically_increasing_id())
    )
    replicated = distinct_texts.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = texts.drop("content").withColumn(
        "salt", pmod(F.hash("doc_id"), lit(num_salts))
    )
    return salted.join(replicated, ["body", "salt"]).drop("body", "salt")
