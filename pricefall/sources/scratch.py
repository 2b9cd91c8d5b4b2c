"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from pricefall.sources.files import get_filesystem_and_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid4().hex


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode.

    Local mode falls back to a temporary directory under the warehouse or, if that is read-only, the SparkFiles root.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        for parent in (
            spark.conf.get("spark.sql.warehouse.dir"),
            SparkFiles.getRootDirectory(),
        ):
            run_dir = f"{parent.rstrip('/')}/pricefall-{_RUN_ID}"
            fs, hadoop_path = get_filesystem_and_path(spark, run_dir)
            if (
                fs.exists(hadoop_path)
                or fs.mkdirs(hadoop_path)
                and fs.deleteOnExit(hadoop_path)
            ):
                return run_dir
    raise ValueError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pricefall/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are deleted when the application exits.

    Besides truncating the lineage, this gives Spark accurate size statistics, so it broadcasts the result
    only if it really is small, and picks the join strategy before shuffling the other side.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
