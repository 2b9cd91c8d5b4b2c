"""Shared sources, sinks and query startup helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricefall.session import configured
from pricefall.sources import files
from pricefall.sources.parquet import save
from pricefall.sources.scratch import cached

# Keyword arguments for ``DataStreamWriter.trigger``, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# State grows with the input, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark silently skips files this much older than the newest one (default: a week). Archived files may be dated 1970.
_MAX_FILE_AGE = "365000d"

_MAX_FILES_PER_BATCH = 10_000
_MAX_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table. A stopped job resumes when restarted."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(
    spark: SparkSession, path: str, schema: StructType, landing: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table for a backfill in about ``batches`` micro-batches, or more if it is very large.

    A table with enough files is read in place. Otherwise it is split once into files under ``landing``.
    """
    source_df = spark.read.schema(schema).parquet(path)
    file_count = len(source_df.inputFiles())
    if file_count < max(batches, 2):
        if not files.exists(spark, f"{landing}/_complete"):
            rows_per_file = min(ceil(source_df.count() / batches), _MAX_ROWS_PER_FILE)
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                landing, mode="overwrite"
            )
            files.write_note(spark, f"{landing}/_complete")
        path = landing
        file_count = len(spark.read.schema(schema).parquet(landing).inputFiles())
    return read_parquet_stream(
        spark,
        path,
        schema,
        min(max(ceil(file_count / batches), 1), _MAX_FILES_PER_BATCH),
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them before the
    shuffle. Since ``current_timestamp`` is fixed per batch, a row is new if its min and max timestamps are equal.
    """
    flagged_df = (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(stream_df.columns)
        .agg(expr("min(_batch) = max(_batch) AS _is_new"))
    )
    return flagged_df.where("_is_new").drop("_is_new")


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new and updated rows and its batch ID.

    An unfinished batch is reprocessed on restart.
    """

    def write_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive query execution (AQE), but joins within a batch need it for skewed keys.
        with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            write_batch(batch, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_with_aqe)
    with configured(stream_df.sparkSession, _state_settings(stream_df.sparkSession)):
        return (
            writer.option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def computed(batch: DataFrame, *, eager: bool = True) -> Iterator[DataFrame]:
    """Cache and fully materialize a micro-batch for a writer that reads it twice or joins it.

    State is committed as the batch is computed, and Spark may skip one side of a join if the other is empty.
    A writer whose first action reads every row anyway can disable ``eager`` to save a pass over the batch.
    """
    with cached(batch):
        if eager:
            batch.write.format("noop").mode("append").save()
        yield batch


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to the table at ``path`` as its own partition, which is overwritten on retry."""
    save(rows, f"{path}/batch={batch_id}")


def merge_batch_summary(
    summary: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    path: str,
    batch_id: int,
) -> DataFrame:
    """Merge a micro-batch's summary into the running summary under ``path`` and return the stored result.

    Batches alternate between two directories, so the previous batch's result is still intact on retry.
    """
    if batch_id > 0:
        previous_summary = summary.sparkSession.read.schema(summary.schema).parquet(
            f"{path}/{(batch_id - 1) % 2}"
        )
        summary = previous_summary.union(summary)
    return save(
        combine(summary).to(summary.schema.toNullable()), f"{path}/{batch_id % 2}"
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, capping shuffle partitions at the default parallelism in local mode.

    Each shuffle partition has its own state store, and on one machine more stores than cores only add overhead.
    """
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if not sc.master.startswith("local"):
        return _STATE_SETTINGS
    return {
        **_STATE_SETTINGS,
        partitions_key: str(
            min(int(spark.conf.get(partitions_key)), sc.defaultParallelism)
        ),
    }
