"""Helpers for running Python on executors and materializing intermediate tables in shared storage."""

from __future__ import annotations

import ctypes
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from importlib import resources
from itertools import count
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from pricefall.llm.arrays import iter_text_slices
from pricefall.session import configured
from pricefall.sources.files import get_filesystem_and_path, qualify_path
from pricefall.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a table is written, but by default they remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each batch has several copies across the JVM and Python, so Spark's default size costs hundreds of MB per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_shipped_to: WeakSet = WeakSet()
_shipping_lock = threading.Lock()


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they can import it without installing it.

    Also cap the session's Arrow batches at 8 MB, unless a limit is already configured.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _shipping_lock:
        if spark.sparkContext in _shipped_to:
            return
        scratch_dir = qualify_path(spark, new_scratch_path(spark, "library"))
        archive_path = f"{scratch_dir}/pricefall-{uuid4().hex}.zip"
        fs, hadoop_path = get_filesystem_and_path(spark, archive_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(_build_library_archive())
        finally:
            stream.close()
        fs.deleteOnExit(hadoop_path.getParent())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_to.add(spark.sparkContext)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of whole texts. Only the ``text`` column is sent to Python."""
    return apply_arrow_udf(
        spark,
        sanitize_text(),
        lambda texts: map(func, iter_text_slices(texts)),
        return_type,
    )


def apply_arrow_udf(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` to Arrow batches of ``column``. It may yield several output arrays per input batch."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)
        _release_memory()

    return arrow_udf(process_batches, return_type)(column)


def aggregate_text_partitions(
    docs: DataFrame,
    func: Callable[[Iterator[pa.StringArray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Aggregate each partition's text slices with ``func`` and return the partial results of all partitions."""

    def aggregate_partition(batches: Batches) -> Batches:
        yield func(
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        )

    return map_batches(
        docs.select(sanitize_text().alias("text")), aggregate_partition, schema
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``func`` through ``mapInArrow``, with this library available on the executors."""
    prepare_workers(df.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a new shared scratch directory, which is deleted on exit.

    A materialized table survives executor loss, and its row numbers are stable across reads.
    """
    scratch_dir = new_scratch_path(spark, "work")
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, mode="errorifexists")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and Arrow and malloc would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # Only glibc provides or needs malloc_trim.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("pricefall", resources.files("pricefall"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
