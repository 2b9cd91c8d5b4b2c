"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Full-length chunks are already complete sequences and are never shuffled. Shorter chunks are hash-partitioned into
pools of bounded size, regardless of source or length, and each pool is packed in one task using bin completion.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from pricefall.llm import bin_completion
from pricefall.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    places,
    build_string_array,
)
from pricefall.llm.runtime import map_batches, prepare_workers, sanitize_text
from pricefall.llm.tokenizer import ID_TYPE, tokenize_documents
from pricefall.sources.scratch import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). A null or empty text yields one chunk containing only ``eos_id``.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, token_ids, offsets in tokenize_documents(
                tokenizer_path, batch, eos_id
            ):
                chunk_counts = -(-np.diff(offsets) // capacity)
                doc_indices = counts_to_parent_indices(chunk_counts)
                chunk_indices = places(chunk_counts)
                chunk_offsets = np.append(
                    offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * capacity,
                        "length": np.diff(chunk_offsets),
                        "ids": build_string_array(
                            token_ids, chunk_offsets * ID_TYPE.itemsize, pa.binary()
                        ),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, pool_pieces: int = 8192, steps_per_chunk: int = 2
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each chunk. ``length`` must be between 1 and ``capacity``.

    Every row is packed, including duplicates. The search in each pool evaluates at most ``steps_per_chunk``
    bin completions per chunk, and never produces more sequences than best-fit packing would for that pool.
    """
    prepare_workers(chunks.sparkSession)
    length = col("length")
    length_check = assert_true(
        length.between(1, capacity), lit(f"A piece must hold 1 to {capacity} tokens.")
    ).isNull()
    # Each chunk starts in its own sequence. A packed sequence inherits the id of its first chunk.
    initial_placement = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    chunks_with_ids = materialize(
        chunks.where(length_check).withColumns(initial_placement)
    )
    short_chunks = chunks_with_ids.where(length < capacity)
    num_pools = short_chunks.count() // pool_pieces + 1
    # Pools are few and evenly sized, so assign them to partitions round-robin. Hash partitioning would cause skew.
    num_partitions = min(
        num_pools, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_pool = (
        short_chunks.select(
            expr(f"pmod(xxhash64(sequence_id), {num_pools}) AS pool"),
            struct("*").alias("piece"),
        )
        .withColumn("task", expr(f"int(pool % {num_partitions})"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(
            pa.Table.from_struct_array(pool["piece"]),
            capacity,
            steps_per_chunk * len(pool),
        )

    return chunks_with_ids.where(length == capacity).union(
        by_pool.applyInArrow(pack_pool, chunks_with_ids.schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, ``n_tokens``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces, binary(''), (ids, piece) -> concat(ids, piece.ids)) AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pack_pool(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    lengths = pool["length"].to_numpy()
    sequence_ids = pool["sequence_id"].to_numpy()
    bins = bin_completion.pack_bins(lengths.tolist(), capacity, max_steps)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slots_per_bin = [len(bin_items) for bin_items in bins]
    first_slots = np.repeat(counts_to_offsets(slots_per_bin)[:-1], slots_per_bin)
    # Chunks of equal length are interchangeable, so assign the k-th shortest chunk to the k-th shortest slot.
    chunk_to_slot = np.empty(len(slot_lengths), np.int64)
    chunk_to_slot[np.lexsort((sequence_ids, lengths))] = np.argsort(
        slot_lengths, kind="stable"
    )
    slot_offsets = counts_to_offsets(slot_lengths)
    placement = {
        "sequence_id": sequence_ids[np.argsort(chunk_to_slot)][first_slots],
        "offset": slot_offsets[:-1] - slot_offsets[first_slots],
    }
    for name, slot_values in placement.items():
        pool = pool.set_column(
            pool.schema.get_field_index(name),
            name,
            pa.array(slot_values[chunk_to_slot]),
        )
    return pool
