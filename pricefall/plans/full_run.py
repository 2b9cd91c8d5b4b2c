"""Run the end-to-end pipeline from raw orders to the dashboard in resumable stages."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cache
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from pricefall import policy
from pricefall.dashboard.document import build_sections, write_document
from pricefall.operators.digest import LedgerDigest
from pricefall.operators.periods import get_ledger_period
from pricefall.plans.exports import export_reports, build_summary_reports
from pricefall.plans.order_intake import write_orders_by_outcome, validate_latest_orders
from pricefall.plans.star_build import write_star
from pricefall.reports.trends import quarterly_summary
from pricefall.sources import files
from pricefall.sources.csv_tables import read_csv
from pricefall.sources.parquet import read_validated_table, read_folder, table_path
from pricefall.sources.schemas import DIMENSIONS, ORDER_LINES, TEXT, columns
from pricefall.sources.star import Star

logger = logging.getLogger(__name__)

STAGES = ("orders", "star", "reports", "dashboard")


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run that reads ``input_dir`` and writes each stage to ``output_dir/<stage>``.

    Stages exchange data only through those directories. After its last write, each stage records a completion
    marker with the input fingerprint, so a rerun skips it unless it was interrupted or the input has changed.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str

    def run(self, last_stage: str = STAGES[-1]) -> list[str]:
        """Run from the first incomplete stage through ``last_stage``, and return the stages that ran."""
        get_digest = cache(lambda: LedgerDigest.of(self.star.ledger))
        writers = {
            "orders": self._file_orders,
            "star": self._write_star,
            "reports": lambda: self._write_reports(get_digest()),
            "dashboard": lambda: self._write_dashboard(get_digest()),
        }
        input_fingerprint = " ".join(
            files.fingerprint(self.spark, table_path(self.input_dir, table))
            for table in (ORDER_LINES, *DIMENSIONS)
        )
        pending = list(
            dropwhile(
                lambda stage: files.read_marker(self.spark, self._mark(stage))
                == input_fingerprint,
                STAGES,
            )
        )
        for stage in reversed(pending):
            files.write_note(self.spark, self._mark(stage), "pending")
        stages_to_run = [
            stage
            for stage in pending
            if STAGES.index(stage) <= STAGES.index(last_stage)
        ]
        for stage in stages_to_run:
            logger.info("Running stage %s", stage)
            writers[stage]()
            files.write_note(self.spark, self._mark(stage), input_fingerprint)
        return stages_to_run

    @property
    def star(self) -> Star:
        """The star schema written by the ``star`` stage."""
        return Star.from_parquet(self.spark, f"{self.output_dir}/star")

    def quarterly_report(self) -> DataFrame:
        """Read the quarterly summary written by the ``reports`` stage."""
        schema = quarterly_summary(self.star.ledger).schema
        return read_csv(
            self.spark, f"{self.output_dir}/reports/quarterly_kpi_summary.csv", schema
        )

    @property
    def _dimensions(self) -> Star:
        return Star.from_parquet(self.spark, self.input_dir)

    def _screened(self) -> DataFrame:
        return validate_latest_orders(
            read_validated_table(self.spark, self.input_dir, ORDER_LINES),
            self._dimensions,
        )

    def _mark(self, stage: str) -> str:
        return f"{self.output_dir}/_stages/{stage}"

    def _file_orders(self) -> None:
        write_orders_by_outcome(self._screened(), f"{self.output_dir}/orders")

    def _write_star(self) -> None:
        orders = read_folder(
            self.spark,
            f"{self.output_dir}/orders",
            columns(*self._screened().schema, outcome=TEXT),
        )
        write_star(orders, self._dimensions, f"{self.output_dir}/star")

    def _write_reports(self, digest: LedgerDigest) -> None:
        export_reports(
            build_summary_reports(digest, self.star), f"{self.output_dir}/reports"
        )

    def _write_dashboard(self, digest: LedgerDigest) -> None:
        _, last_sale_date = get_ledger_period(digest.by_day)
        year = last_sale_date.year if last_sale_date else policy.REPORTING_YEAR
        write_document(
            build_sections(digest, self.star, year),
            year,
            f"{self.output_dir}/dashboard",
        )
