"""Upsert contracts from a change feed and build their version history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricefall.operators.dedupe import latest_per_key
from pricefall.operators.ordered import SlicedWindow, lead_value, lag_value, running_sum
from pricefall.sources import files
from pricefall.sources.parquet import PartitionedTable, choose_bucket_count, bucket_sql
from pricefall.sources.schemas import CONTRACT_UPDATES, CONTRACTS, INT, columns

_TERM_COLUMNS_SQL = ", ".join(
    name for name in CONTRACTS.columns if name != "contract_id"
)


@dataclass(frozen=True)
class ContractStore:
    """A table holding the latest update for each contract, bucketed by contract id.

    Deleted contracts are kept as tombstones so that stale, late-arriving updates can be detected. This makes
    merges idempotent and independent of batch order.
    """

    spark: SparkSession
    path: str

    def create(self, contracts: DataFrame, buckets: int | None = None) -> None:
        """Initialize the store. An update rewrites one bucket; by default ``buckets`` is derived from the row count."""
        buckets = buckets or choose_bucket_count(contracts.count())
        self._table.overwrite(_with_bucket(_as_updates(contracts), buckets))
        files.write_note(self.spark, self._buckets_note, str(buckets))

    def exists(self) -> bool:
        """Return whether :meth:`create` has completed."""
        return files.read_marker(self.spark, self._buckets_note) is not None

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest change for each contract, rewriting only the affected buckets."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no contract register at {self.path}. Create it first."
            )
        table = self._table
        table.recover()
        bucketed_updates = _with_bucket(
            updates, int(files.read_marker(self.spark, self._buckets_note))
        )
        affected_partitions = table.partitions_of(bucketed_updates)
        candidates = table.read(affected_partitions).unionByName(bucketed_updates)
        table.replace(
            affected_partitions,
            latest_per_key(candidates, ["contract_id"], "changed_at", "update_id"),
        )

    def contracts(self) -> DataFrame:
        """Return the non-deleted contracts. ``last_update_id`` is null for those that were never updated."""
        return (
            self._table.read()
            .where("NOT is_deleted")
            .selectExpr(*CONTRACTS.columns, "update_id AS last_update_id")
        )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.path,
            columns(*CONTRACT_UPDATES.schema, bucket=INT),
            ("bucket",),
        )

    @property
    def _buckets_note(self) -> str:
        return f"{self.path}/_buckets"


def build_contract_history(contracts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of contract terms, each version valid from ``valid_from`` to ``valid_to`` (exclusive).

    No-op updates do not create a version, and a delete closes the current one. ``valid_from`` is null for
    initial versions from the contract table, and ``valid_to`` is null for current versions.
    """
    events = _as_updates(contracts).unionByName(
        latest_per_key(updates, ["contract_id", "changed_at"], "update_id")
    )
    state_sql = (
        f"struct(if(is_deleted, NULL, struct({_TERM_COLUMNS_SQL})) AS terms) AS state"
    )
    changes = (
        SlicedWindow.over(
            events.selectExpr("contract_id", "changed_at", state_sql),
            ["contract_id"],
            ["changed_at"],
        )
        .with_columns(former_state=lag_value("state"))
        .where("state IS DISTINCT FROM former_state")
        .with_columns(
            version=running_sum("int(state.terms IS NOT NULL)"),
            valid_to=lead_value("changed_at"),
        )
    )
    return (
        changes.rows()
        .where("state.terms IS NOT NULL")
        .selectExpr(
            "contract_id",
            "int(version) AS version",
            "changed_at AS valid_from",
            "valid_to",
            "state.terms.*",
        )
    )


def _as_updates(contracts: DataFrame) -> DataFrame:
    """Convert contracts to updates with a null timestamp, so they sort before all real updates."""
    update_cols = (
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ltz) AS changed_at",
        "false AS is_deleted",
    )
    return contracts.selectExpr(*update_cols, *CONTRACTS.columns)


def _with_bucket(updates: DataFrame, buckets: int) -> DataFrame:
    return updates.selectExpr(
        *CONTRACT_UPDATES.columns, bucket_sql("contract_id", buckets)
    )
