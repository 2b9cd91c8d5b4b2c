"""Read and write Parquet tables, including partitioned tables that are updated in place."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pricefall.session import run_concurrently
from pricefall.sources import files
from pricefall.sources.schemas import Table

MONTH_PARTITION_COLUMNS = ("year", "month")

# The values of a table's partition columns, such as (2025, 12).
Partition = tuple[int, ...]

ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 4096

_MAX_CONCURRENT_FOLDERS = 16


def table_path(folder: str, table: Table) -> str:
    """Return the table's path in a data folder. The path may be a single file or a directory."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_validated_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an externally produced table, raising ``SchemaError`` if a declared column is missing or mistyped."""
    return table.require(spark.read.parquet(table_path(folder, table)))


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` in the schema's column order, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).where("false")


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    _overwriting(rows, partition_by).parquet(path)
    return read_folder(rows.sparkSession, path, rows.schema)


def choose_bucket_count(rows: int) -> int:
    """Choose a bucket count for the given row count, balancing write amplification against small files."""
    return min(rows // ROWS_PER_BUCKET + 1, MAX_BUCKETS)


def bucket_sql(key: str, buckets: int) -> str:
    """Return a SQL expression that hashes ``key`` into a ``bucket`` column."""
    return f"int(pmod(xxhash64({key}), {buckets})) AS bucket"


def move_partitions(
    spark: SparkSession, source: str, target: str, folders: Sequence[str]
) -> None:
    """Move any remaining files in the given partitions from ``source`` to ``target`` without reading them."""
    _for_each_folder(
        spark,
        lambda folder: files.move_files(
            spark, f"{source}/{folder}", f"{target}/{folder}"
        ),
        folders,
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table, partitioned by integer columns, that supports recoverable partition overwrites.

    A merge reads the partitions it replaces, so a failure during a direct overwrite would lose data.
    :meth:`replace` therefore stages the new partitions, truncates the old ones and renames the staged files into
    place. :meth:`recover` completes an interrupted commit. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = MONTH_PARTITION_COLUMNS

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if partitions is None:
            return read_folder(self.spark, self.path, self.schema)
        folders = (f"{self.path}/{self._folder(partition)}" for partition in partitions)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        existing = [folder for folder in folders if files.exists(self.spark, folder)]
        return (
            reader.parquet(*existing).selectExpr(*self.schema.names)
            if existing
            else create_empty_df(self.spark, self.schema)
        )

    def partitions_of(self, *change_dfs: DataFrame) -> list[Partition]:
        """Return the sorted, distinct partition values in the given DataFrames."""
        partitions_df = reduce(
            DataFrame.union, (df.selectExpr(*self.partition_by) for df in change_dfs)
        )
        return sorted(tuple(row) for row in partitions_df.distinct().collect())

    def overwrite(self, rows: DataFrame, *, laid_out: bool = False) -> None:
        """Overwrite the whole table with ``rows``, which must not be read from this table.

        Set ``laid_out`` to skip the shuffle when the input is already distributed by the partition columns.
        """
        self._write(rows, self.path, laid_out)
        files.write_note(self.spark, f"{self.path}/_merge/created")

    def was_created(self) -> bool:
        """Return whether :meth:`overwrite` completed successfully."""
        return files.exists(self.spark, f"{self.path}/_merge/created")

    def replace(
        self,
        partitions: Sequence[Partition],
        rows: DataFrame,
        step: str | None = None,
        *,
        laid_out: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be read from this table.

        If given, ``step`` is recorded with the commit and reported by :meth:`finished_steps`.
        See :meth:`overwrite` for ``laid_out``.
        """
        if self._unfinished_change():
            raise RuntimeError(
                f"The last change to {self.path} was interrupted. Call recover() and read it again."
            )
        if partitions:
            self._write(rows, self._staged, laid_out)
        folders = [self._folder(partition) for partition in partitions]
        change = {
            "change_id": uuid4().hex,
            "folders": folders,
            "step": step,
            "schema": self.schema.jsonValue(),
        }
        files.write_note(self.spark, self._pending_note, json.dumps(change))
        self._commit(**change)

    def left_aside(self) -> DataFrame:
        """Return the rows left in staging by the last :meth:`replace` write: those outside its target partitions."""
        return read_folder(self.spark, self._staged, self.schema)

    def recover(self) -> None:
        """Commit any fully staged change that is still pending. Call this before planning the next change."""
        if change := self._unfinished_change():
            self._commit(**change)

    def finished_steps(self) -> set[str]:
        """Return the names of the steps committed to this table."""
        return set(files.list_names(self.spark, self._steps))

    @property
    def _staged(self) -> str:
        return f"{self.path}/_merge/staged"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_merge/pending"

    @property
    def _emptied_note(self) -> str:
        return f"{self.path}/_merge/emptied"

    @property
    def _steps(self) -> str:
        return f"{self.path}/_merge/finished"

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )

    def _unfinished_change(self) -> dict | None:
        change_json = files.read_marker(self.spark, self._pending_note)
        return json.loads(change_json) if change_json else None

    def _write(self, rows: DataFrame, path: str, laid_out: bool) -> None:
        rows = rows.to(self.schema)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        _overwriting(
            rows if laid_out else rows.hint("rebalance", *self.partition_by),
            self.partition_by,
        ).parquet(path)

    def _commit(
        self, change_id: str, folders: list[str], step: str | None, schema: dict
    ) -> None:
        # A retry must not truncate the partitions again once staged files have started moving into them.
        if files.read_marker(self.spark, self._emptied_note) != change_id:
            # Use the schema stored with the change, since the recovering job's schema may have fewer columns.
            empty_df = create_empty_df(self.spark, StructType.fromJson(schema)).drop(
                *self.partition_by
            )
            stale_paths = [
                path
                for folder in folders
                if files.exists(self.spark, path := f"{self.path}/{folder}")
            ]
            _for_each_folder(
                self.spark,
                lambda path: _overwriting(empty_df).parquet(path),
                stale_paths,
            )
            files.write_note(self.spark, self._emptied_note, change_id)
        move_partitions(self.spark, self._staged, self.path, folders)
        if step:
            files.write_note(self.spark, f"{self._steps}/{step}")
        files.write_note(self.spark, self._pending_note, "")


def _overwriting(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def _for_each_folder(
    spark: SparkSession, action: Callable[[str], None], folders: Sequence[str]
) -> None:
    for folder_batch in batched(folders, _MAX_CONCURRENT_FOLDERS):
        run_concurrently(spark, *(partial(action, folder) for folder in folder_batch))
