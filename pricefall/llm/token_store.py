"""On-disk storage of token ids as one stream in ascending ``doc_id`` order, split into grammar-compressed shards.

A store is a directory of two Parquet tables. Both use Spark's normal commit protocol, so task retries are safe:

- ``shards`` has one row per shard of whole documents, holding their ids and lengths and the four arrays of the
  shard's :class:`~pricefall.llm.grammar.Grammar`. Each 32-bit array is stored as byte planes (all least
  significant bytes, then all second bytes, and so on), so that file compression can remove the unused bits.
- ``parts`` has one row per write task, holding its starting token offset. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, spark_partition_id

from pricefall.llm.arrays import build_list_array, counts_to_offsets, build_string_array
from pricefall.llm.grammar import Grammar
from pricefall.llm.runtime import map_batches, sanitize_text
from pricefall.llm.tokenizer import ID_TYPE, tokenize_documents

_GRAMMAR_COLUMNS = ("left", "right", "lengths", "symbols")
_SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, first_id long, last_id long, doc_ids array<long>, doc_tokens array<long>, "
    "terminals long, left binary, right binary, lengths binary, symbols binary"
)

# Each shard is one large row, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write a new store at ``path``, which must not already contain one.

    Null or empty text yields only ``end_id``. Null document ids sort last, and ties are broken by the text's CRC-32.
    """

    def tokenize_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for doc_ids, token_ids, offsets in tokenize_documents(
                tokenizer_path, batch, end_id
            ):
                yield _build_shard_row(
                    tokens_written,
                    doc_ids,
                    np.diff(offsets),
                    Grammar.compress(token_ids),
                )
                tokens_written += len(token_ids)

    sort_cols = [col("doc_id").asc_nulls_last(), col("checksum")]
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    partitioned_df = texts_df.withColumn("checksum", crc32("text")).repartitionByRange(
        *sort_cols
    )
    shards_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_cols, "text"),
        tokenize_and_compress,
        _SHARD_SCHEMA,
    )
    shards_df.withColumn("part", spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")

    part_sizes_df = (
        _read_shards(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_stored_documents(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    If ``between`` is given, only documents in that inclusive ``doc_id`` range are decompressed.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            doc_ids = shard["doc_ids"].values
            offsets = counts_to_offsets(shard["doc_tokens"].values.to_numpy())
            if between:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = np.searchsorted(non_null_ids, between[0])
                stop = np.searchsorted(non_null_ids, between[1], "right")
                doc_ids = doc_ids[start:stop]
                offsets = offsets[start : max(start, stop) + 1]
            token_ids = grammar.expand(offsets[0], offsets[-1])
            columns = [
                doc_ids,
                shard["start"].as_py() + offsets[:-1],
                np.diff(offsets),
                _ids_to_binary(token_ids, offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    shards_df = _read_shards_with_offsets(spark, path)
    if between:
        shards_df = shards_df.where(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    return map_batches(
        shards_df, decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_stored_tokens(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_start = shard["start"].as_py()
            bounds = np.clip(
                [start - shard_start, max(start, stop) - shard_start],
                0,
                shard["n_tokens"].as_py(),
            )
            yield pa.record_batch(
                {
                    "start": shard_start + bounds[:1],
                    "ids": _ids_to_binary(grammar.expand(*bounds), bounds),
                }
            )

    shards_df = _read_shards_with_offsets(spark, path).where(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    return map_batches(shards_df, decompress, "start long, ids binary")


def _build_shard_row(
    start: int, doc_ids: pa.Array, token_counts: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(doc_ids)])
    byte_planes = {
        name: getattr(grammar, name).astype("<i4").view(np.uint8).reshape(-1, 4).T
        for name in _GRAMMAR_COLUMNS
    }
    return pa.record_batch(
        {
            "start_in_part": [start],
            "n_tokens": [int(token_counts.sum())],
            "first_id": pa.array([pc.min(doc_ids).as_py()], pa.int64()),
            "last_id": pa.array([pc.max(doc_ids).as_py()], pa.int64()),
            "doc_ids": build_list_array(doc_ids, list_offsets),
            "doc_tokens": build_list_array(token_counts, list_offsets),
            "terminals": [grammar.terminals],
            **{
                name: pa.array([values.tobytes()], pa.binary())
                for name, values in byte_planes.items()
            },
        }
    )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            byte_planes = (
                np.frombuffer(shard[name].as_py(), np.uint8).reshape(4, -1)
                for name in _GRAMMAR_COLUMNS
            )
            arrays = (
                np.stack(list(values), axis=1).view("<i4").ravel()
                for values in byte_planes
            )
            yield shard, Grammar(shard["terminals"].as_py(), *arrays)


def _ids_to_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return build_string_array(
        token_ids.astype(ID_TYPE),
        (offsets - offsets[0]) * ID_TYPE.itemsize,
        pa.binary(),
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    # With one 12-byte row per write task, this table is small enough to broadcast on any cluster.
    parts_df = broadcast(
        spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    )
    return (
        _read_shards(spark, path)
        .join(parts_df, "part")
        .withColumn("start", expr("part_start + start_in_part"))
    )
