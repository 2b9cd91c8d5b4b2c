"""The star schema: the sales ledger and its five dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricefall.functions.calendar import DEFAULT_POSTED_AT
from pricefall.operators.ordered import with_global_row_number
from pricefall.session import run_concurrently
from pricefall.sources import files, schemas
from pricefall.sources.csv_tables import read_csv, write_csv
from pricefall.sources.parquet import read_table
from pricefall.sources.schemas import STAR_TABLES, Table


@dataclass(frozen=True)
class Star:
    """Storage-independent access to the six star schema tables. Each table is read lazily on access."""

    spark: SparkSession
    read: Callable[[Table], DataFrame]

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Star:
        """The star in a folder that holds ``fact_transactions.parquet``, ``dim_products.parquet`` and so on."""
        return cls(spark, partial(read_table, spark, folder))

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Star:
        """The star in a folder that holds ``fact_transactions.csv``, ``dim_products.csv`` and so on.

        A ledger may lack ``posted_at``, and promotions may lack ``priority``, which their order then gives.
        """
        return cls(spark, partial(_read_csv_with_optional_priority, spark, folder))

    @classmethod
    def from_catalog(cls, spark: SparkSession) -> Star:
        """Load the star schema from the session's views or catalog tables."""
        return cls(spark, lambda table: spark.table(table.name))

    @property
    def ledger(self) -> DataFrame:
        return self.read(schemas.LEDGER)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @property
    def distributors(self) -> DataFrame:
        return self.read(schemas.DISTRIBUTORS)

    @property
    def promotions(self) -> DataFrame:
        return self.read(schemas.PROMOTIONS)

    @property
    def contracts(self) -> DataFrame:
        return self.read(schemas.CONTRACTS)

    @property
    def competitors(self) -> DataFrame:
        return self.read(schemas.COMPETITORS)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for table in STAR_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def export_csv(self, folder: str, tables: Sequence[Table] = STAR_TABLES) -> Star:
        """Write one CSV folder per table, overwriting any earlier export, and return a ``Star`` over the output."""

        def export_table(table: Table) -> None:
            write_csv(
                self.read(table).selectExpr(*table.columns), _csv_path(folder, table)
            )

        run_concurrently(
            self.spark, *(partial(export_table, table) for table in tables)
        )
        return Star.from_csv(self.spark, folder)


def _csv_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.csv"


def _read_csv_with_optional_priority(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    path = _csv_path(folder, table)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no file {table.name}.csv in {folder}.")
    if (
        table.delivered == table.schema
        or spark.read.csv(path, header=True).columns != table.delivered.names
    ):
        return read_csv(spark, path, table.schema)
    df = read_csv(spark, path, table.delivered)
    if table is schemas.LEDGER:
        return df.selectExpr("*", f"{DEFAULT_POSTED_AT} AS posted_at")
    indexed_df = df.selectExpr(
        "*",
        "input_file_name() AS file_path",
        "monotonically_increasing_id() AS line_id",
    )
    return with_global_row_number(indexed_df, ["file_path", "line_id"], "priority").to(
        table.schema
    )
