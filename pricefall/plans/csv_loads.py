"""Load possibly malformed CSV files into typed tables and quarantine the invalid lines."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, regexp_replace
from pyspark.sql.types import StructType

from pricefall.functions.calendar import DEFAULT_POSTED_AT
from pricefall.operators.dedupe import first_per_key, latest_per_key
from pricefall.operators.ordered import with_global_row_number
from pricefall.operators.periods import with_sale_period
from pricefall.plans.ledger_upkeep import get_ledger_table
from pricefall.session import run_concurrently
from pricefall.sources import files
from pricefall.sources.csv_lines import parse_table
from pricefall.sources.parquet import read_folder, save, table_path
from pricefall.sources.schemas import (
    COMPETITORS,
    CSV_LINE_SCHEMA,
    DIMENSIONS,
    INT,
    LEDGER,
    PROMOTIONS,
    TEXT,
    Table,
    columns,
)
from pricefall.sources.scratch import materialize
from pricefall.sources.star import Star

REJECTED_LINE_SCHEMA = columns(*CSV_LINE_SCHEMA, file_path=TEXT, reason=TEXT)

_FILE_SCHEMA = columns(file_path=TEXT, file_name=TEXT, content=TEXT)
_FILE_ORDER = ["file_path", "line_id"]


@dataclass(frozen=True)
class LedgerArchive:
    """An incrementally loaded archive of ledger CSV files that ingests each file once.

    Each load parses its lines once and writes them to ``records/load=N``, partitioned into typed records
    (``outcome=accepted``) and quarantined lines (``outcome=rejected``). A load becomes visible only after its
    completion marker is written, so an interrupted load is ignored and overwritten by the next one.
    """

    spark: SparkSession
    folder: str

    def load(self, lines: DataFrame) -> None:
        """Ingest files, skipping those already archived with the same name and content.

        A file that has changed since it was loaded from the same path replaces its earlier version. Part files in
        a Spark output directory are treated as one file, since their names change on every export.
        """
        load_id = self._finished_loads()
        lines = lines.withColumn(
            "file_path", regexp_replace("file_path", "/part-[^/]*$", "")
        )
        checksum = expr(
            "count(*) || ':' || sum(CAST(xxhash64(line_text) AS decimal(19))) AS content"
        )
        new_files = lines.groupBy("file_path", "file_name").agg(checksum)
        if load_id:
            new_files = materialize(
                new_files.join(
                    self._current_files(), ["file_name", "content"], "left_anti"
                )
            )
            if new_files.isEmpty():
                return
            lines = lines.join(new_files, "file_path", "left_semi")
        run_concurrently(
            self.spark,
            partial(file_ledger_lines, lines, f"{self.folder}/records/load={load_id}"),
            partial(save, new_files, f"{self.folder}/files/load={load_id}"),
        )
        files.write_note(self.spark, f"{self.folder}/finished/{load_id}")

    def records(self) -> DataFrame:
        """Return accepted records with their typed values and rejected lines with their raw text and ``reason``."""
        records = self._read(
            "records", columns(*REJECTED_LINE_SCHEMA, *LEDGER.schema, outcome=TEXT)
        )
        version_keys = ["file_path", "load"]
        superseded_files = materialize(
            self._read("files", _FILE_SCHEMA).join(
                self._current_files(), version_keys, "left_anti"
            )
        )
        return records.join(superseded_files, version_keys, "left_anti")

    def sales(self) -> DataFrame:
        """Return the accepted records in the ledger schema."""
        return self.records().where("outcome = 'accepted'").selectExpr(*LEDGER.columns)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file name and rejection reason."""
        return (
            self.records()
            .where("outcome = 'rejected'")
            .selectExpr(*REJECTED_LINE_SCHEMA.names)
        )

    def _current_files(self) -> DataFrame:
        return latest_per_key(self._read("files", _FILE_SCHEMA), ["file_path"], "load")

    def _finished_loads(self) -> int:
        return len(files.list_names(self.spark, f"{self.folder}/finished"))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        loads = read_folder(
            self.spark, f"{self.folder}/{name}", columns(*schema, load=INT)
        )
        return loads.where(f"load < {self._finished_loads()}")


def file_ledger_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse ledger lines, overwrite ``path`` with them partitioned by outcome, and return the accepted records."""
    parsed = parse_table(
        lines, LEDGER, required=("transaction_id", "transaction_date")
    ).withColumns(
        {
            "line_text": expr("if(reason IS NULL, NULL, line_text)"),
            "outcome": expr("if(reason IS NULL, 'accepted', 'rejected')"),
        }
    )
    return (
        save(parsed, path, ["outcome"])
        .where("outcome = 'accepted'")
        .selectExpr(*LEDGER.columns)
    )


def load_dimensions(
    lines: DataFrame, folder: str, unique_ids: bool = False
) -> DataFrame:
    """Write the five dimensions from the lines of ``dim_products.csv`` and its like, replacing earlier ones.

    Other files are ignored. If the promotions' file has no ``priority``, its order gives it. With ``unique_ids``,
    only the first record of an id counts. Returns the rejected lines, which are written to ``quarantine``.
    """
    parsed_tables = {
        table.name: parse_table(
            lines.where(f"file_name = '{table.name}.csv'"),
            table,
            required=(table.columns[0],),
        )
        for table in DIMENSIONS
    }

    def write_dimension(table: Table) -> None:
        records = parsed_tables[table.name].where("reason IS NULL")
        if unique_ids and table is not COMPETITORS:
            records = first_per_key(records, table.columns[:1], _FILE_ORDER)
        if table is PROMOTIONS:
            records = with_global_row_number(records, _FILE_ORDER, "place").withColumn(
                "priority", coalesce("priority", "place")
            )
        save(records.to(table.schema), table_path(folder, table))

    def write_quarantine() -> DataFrame:
        rejected_dfs = (
            df.where("reason IS NOT NULL").select(REJECTED_LINE_SCHEMA.names)
            for df in parsed_tables.values()
        )
        return save(reduce(DataFrame.union, rejected_dfs), f"{folder}/quarantine")

    quarantine, *_ = run_concurrently(
        lines.sparkSession,
        write_quarantine,
        *(partial(write_dimension, table) for table in DIMENSIONS),
    )
    return quarantine


def require_files(
    ledger_lines: DataFrame, dimension_lines: DataFrame, dimensions: Iterable[Table]
) -> None:
    """Raise ``FileNotFoundError`` listing any missing or empty files for the ledger and the given dimensions.

    A header-only file counts as present.
    """
    expected_files = [f"{table.name}.csv" for table in dimensions]
    present = (
        dimension_lines.where(col("file_name").isin(expected_files))
        .select("file_name")
        .distinct()
        .collect()
    )
    missing = sorted(set(expected_files) - {row.file_name for row in present})
    if ledger_lines.isEmpty():
        missing.append(f"{LEDGER.name}.csv")
    if missing:
        raise FileNotFoundError(
            f"These files were not delivered or are empty: {', '.join(missing)}."
        )


def import_star(
    ledger_lines: DataFrame, dimension_lines: DataFrame, folder: str
) -> Star:
    """Load the files for all six tables and write the valid records to ``folder`` as a star schema.

    Ledger files are loaded incrementally across imports. Dimensions other than competitors are deduplicated
    by ID, keeping the first record.
    """
    require_files(ledger_lines, dimension_lines, DIMENSIONS)
    spark = ledger_lines.sparkSession
    archive = LedgerArchive(spark, f"{folder}/archive")
    run_concurrently(
        spark,
        partial(archive.load, ledger_lines),
        partial(load_dimensions, dimension_lines, folder, unique_ids=True),
    )
    sales = archive.sales().withColumn(
        "posted_at", expr(f"coalesce(posted_at, {DEFAULT_POSTED_AT})")
    )
    get_ledger_table(spark, table_path(folder, LEDGER)).overwrite(
        with_sale_period(sales)
    )
    return Star.from_parquet(spark, folder)
