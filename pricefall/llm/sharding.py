"""Sharding by minimax contiguous partitioning: minimise the largest shard without splitting any group.

Spark sorts the rows and computes running size totals. The shard capacity is then found by binary search with a
greedy feasibility check, which needs only the group boundaries near its cuts and fetches them a page at a time.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from pricefall.llm.exact_dedup import hash128
from pricefall.llm.runtime import work_tables
from pricefall.llm.skew import skew_join
from pricefall.operators.ordered import SlicedWindow
from pricefall.sources.scratch import materialize

# Number of evenly spaced boundaries to fetch from each range of groups that may contain a cut.
PAGE_BOUNDARIES = 2048


class Boundary(NamedTuple):
    """A boundary between two groups, represented by the cumulative totals before it."""

    groups: int
    size: int
    rows: int


def text_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def text_group_key() -> Column:
    """Return a hash key that groups identical texts, treating null as empty."""
    return hash128(coalesce(col("text"), lit("")))


def assign_shards(
    docs: DataFrame, shards: int, size: Column, group_key: Column
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the zero-based row number within the shard) to rows with a ``doc_id``.

    Rows with the same ``group_key`` stay together. Groups are ordered by minimum id and their rows by id, with
    nulls last and ties in input order. A null ``size`` counts as 0. A group that exceeds the capacity gets its
    own shard, so the others stay balanced. A shard is empty only if there are fewer groups than shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    cumulative_df = _with_running_totals(docs, size, group_key)
    starts = [
        0,
        *(cut.rows for cut in _BoundaryIndex(cumulative_df).minimax_cuts(shards)[:-1]),
    ]
    shard_offsets = array(*(lit(start).cast("long") for start in starts))
    shard = (
        F.size(F.filter(shard_offsets, lambda offset: offset < col("rows_through"))) - 1
    )
    slot = col("rows_through") - 1 - shard_offsets[shard]
    assigned_doc = col("document").withField("shard", shard).withField("slot", slot)
    return cumulative_df.select(assigned_doc.alias("document")).select("document.*")


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write documents to a new directory partitioned by shard, balancing bytes and co-locating identical texts.

    Shard boundaries are computed from ids and sizes only. Reading a shard's files in name order gives slot order.
    """
    sizes_df = docs.select(
        "doc_id", text_size().alias("size"), text_group_key().alias("group_key")
    )
    groups = assign_shards(sizes_df, shards, col("size"), col("group_key")).groupBy(
        "group_key", "shard"
    )
    assignments_df = materialize(
        groups.agg(F.min("slot").alias("first_slot"), count("*").alias("members"))
    )
    keyed_df = docs.drop("shard").select(
        struct("*").alias("document"), text_group_key().alias("group_key")
    )
    sort_cols = ["shard", "first_slot", asc_nulls_last("document.doc_id")]
    sorted_df = (
        skew_join(keyed_df, assignments_df, "group_key", "members")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df.select("document.*", "shard").write.partitionBy("shard").parquet(path)


def _with_running_totals(docs: DataFrame, size: Column, group_key: Column) -> DataFrame:
    """Return rows in their final order with inclusive running totals of group count, size and row count."""
    keyed_df = docs.select(
        struct("*").alias("document"),
        "doc_id",
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct(group_key.alias("key")).alias("group_key"),
        monotonically_increasing_id().alias("row"),
    )
    within_group_order = ["doc_id IS NULL", "doc_id", "row"]
    with work_tables(docs.sparkSession) as materialize_temp:
        keyed_df = materialize_temp(keyed_df)
        group_stats_df = keyed_df.groupBy("group_key").agg(
            expr("min(doc_id) AS first_id"),
            expr(f"min_by(row, struct({', '.join(within_group_order)})) AS first_row"),
            expr("count(*) AS members"),
        )
        joined_df = skew_join(
            keyed_df, materialize_temp(group_stats_df), "group_key", "members"
        ).drop("group_key", "members")
        window = SlicedWindow.over(
            joined_df,
            [],
            ["first_id IS NULL", "first_id", "first_row", *within_group_order],
        )
    running_totals = window.with_running_sums(
        groups_through="int(row = first_row)", size_through="size", rows_through="1"
    )
    return materialize(running_totals.rows())


class _BoundaryIndex:
    """A sparse, lazily loaded index of group boundaries. Adjacent entries may be many groups apart."""

    def __init__(self, cumulative_df: DataFrame) -> None:
        self._group_starts = cumulative_df.where("row = first_row")
        totals = cumulative_df.selectExpr(
            *(f"coalesce(max({name}_through), 0)" for name in Boundary._fields)
        ).first()
        self._end = Boundary(*totals)
        self._known = sorted({Boundary(0, 0, 0), self._end})

    def minimax_cuts(self, shards: int) -> list[Boundary]:
        """Return the end boundary of each shard at the minimum feasible capacity."""
        capacity = bisect_left(
            range(self._end.size),
            True,
            key=lambda capacity: self._suffices(capacity, shards),
        )
        cuts, unresolved_ranges = self._fill(capacity, shards, hopeful=False)
        while unresolved_ranges:
            self._fetch(unresolved_ranges)
            cuts, unresolved_ranges = self._fill(capacity, shards, hopeful=False)
        # Greedy packing can run out of groups early, so reserve one for each remaining shard.
        surplus_groups = max(self._end.groups - shards, 0)
        ends = [
            min(cut.groups, surplus_groups + shard_count)
            for shard_count, cut in enumerate(cuts, 1)
        ]
        if missing := set(ends) - {boundary.groups for boundary in self._known}:
            self._fetch((end - 1, end + 1) for end in missing)
        return [
            self._known[bisect_left(self._known, end, key=attrgetter("groups"))]
            for end in ends
        ]

    def _suffices(self, capacity: int, shards: int) -> bool:
        while True:
            pessimistic_cuts, pessimistic_ranges = self._fill(
                capacity, shards, hopeful=False
            )
            optimistic_cuts, optimistic_ranges = self._fill(
                capacity, shards, hopeful=True
            )
            if (pessimistic_cuts[-1] == self._end) == (
                optimistic_cuts[-1] == self._end
            ):
                return pessimistic_cuts[-1] == self._end
            self._fetch(pessimistic_ranges | optimistic_ranges)

    def _fill(
        self, capacity: int, shards: int, hopeful: bool
    ) -> tuple[list[Boundary], set[tuple[int, int]]]:
        """Return greedy cuts rounded to known boundaries (up if ``hopeful``) and the unfetched ranges they fell in."""
        cuts, unresolved_ranges, start = [], set(), 0
        for _ in range(shards):
            stop = (
                bisect_right(
                    self._known,
                    self._known[start].size + capacity,
                    key=attrgetter("size"),
                )
                - 1
            )
            if self._known[stop] != self._end:
                lower = self._known[stop].groups
                upper = self._known[stop + 1].groups
                if upper - lower > 1:
                    unresolved_ranges.add((lower, upper))
                    stop += hopeful
                elif stop == start:
                    stop += 1
            cuts.append(self._known[stop])
            start = stop
        return cuts, unresolved_ranges

    def _fetch(self, group_ranges: Iterable[tuple[int, int]]) -> None:
        pages = [
            (lower + 1, upper, -((lower - upper) // PAGE_BOUNDARIES))
            for lower, upper in group_ranges
        ]
        when_clauses = " ".join(
            f"WHEN groups_through BETWEEN {first} AND {last} THEN (groups_through - {first}) % {step} = 0"
            for first, last, step in pages
        )
        boundaries_df = self._group_starts.where(f"CASE {when_clauses} END")
        boundaries_df = boundaries_df.selectExpr(
            "groups_through - 1", "size_through - size", "rows_through - 1"
        )
        self._known = sorted(
            {*self._known, *(Boundary(*row) for row in boundaries_df.collect())}
        )
