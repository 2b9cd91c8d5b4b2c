"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings (Rong et al., 2013).

Under any global shingle ordering, two similar sets share a shingle in their *prefixes*. A set's prefix is its
first ``k + 1`` shingles, where ``k`` is the most that a matching set can lack. Each ordering is therefore a
filter with no false negatives, and only pairs that pass all of these filters are verified:

1. *Unique shingles first.* A document whose prefix shingles occur in no other document has no match. Counting
   a fixed range of the hash space is enough to prune most documents before the similarity join.
2. *Rarest first*, by exact frequency over the remaining sets. This ordering defines the buckets. Boilerplate
   sorts last, so it only produces candidate pairs among sets that contain little else.
3. *Three pseudorandom orderings*, applied within each bucket (see :mod:`pricefall.llm.shingles`).

Identical sets are joined once, as are *equivalent* sets (``twins``): sets of equal size that differ only in unique
shingles, such as a template filled in with serial numbers. Buckets are split into tiles of bounded size, and each
tile returns one row per set, not per pair. Counting the links among ``n`` non-equivalent near duplicates still
takes ``n**2`` steps. When only components are needed, sets that are already connected are not compared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from pricefall.llm.arrays import flatten_lists, build_list_array, counts_to_offsets
from pricefall.llm.components import connected_components
from pricefall.llm.runtime import (
    Materializer,
    apply_text_udf,
    sanitize_text,
    work_tables,
)
from pricefall.llm.shingles import link_tile, shingle_sets
from pricefall.llm.skew import (
    get_first_document_per_key,
    skew_join,
    split_by_bitmap_filter,
)
from pricefall.sources.scratch import materialize

# Approximate shingle and set limits per block. Each tile compares two blocks.
BLOCK_SHINGLES = 2**18
BLOCK_SETS = 1024

# The first filter counts this multiple of a prefix's share of the hash space, to allow for variance and boilerplate.
_SCREEN_MARGIN = 4 / 3


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75, count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` per input row.

    Two rows are linked when their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.
    Shingles are compared by 64-bit hash. ``component_id`` is the smallest id in the connected component, or null
    if all its ids are null. Duplicate rows are linked to each other. Texts without words are never linked.
    """
    assignments = _assign_components(docs, width, percent, count_links)
    return assignments.select(
        "source.doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving all columns."""
    linked = _assign_components(docs, width, percent, every_link=False).where(
        "n_links > 0"
    )
    candidates, unlinked = split_by_bitmap_filter(docs, linked.select("source.doc_id"))
    has_words = sanitize_text().rlike(r"[^\x20\x09-\x0D]")
    duplicate_keys = linked.where("source <> first_source").select("source").distinct()
    deduplicated = get_first_document_per_key(
        candidates.where(has_words), source=_source_row_key()
    ).join(duplicate_keys, "source", "left_anti")
    return unlinked.union(candidates.where(~has_words)).union(
        deduplicated.select("document.*")
    )


def _source_row_key() -> Column:
    """Build a join key that identifies an input text even if its id is null or duplicated."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def _assign_components(
    docs: DataFrame, width: int, percent: int, every_link: bool
) -> DataFrame:
    """Assign each row to a component. Without ``every_link``, ``n_links`` counts only the links used to find it."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be 1 to 100 percent."
        )
    texts = docs.select("doc_id", "text")
    with work_tables(docs.sparkSession) as materialize_temp:
        signatures = materialize_temp(_compute_signatures(texts, width, percent))
        nodes = materialize_temp(_select_candidate_nodes(signatures, percent))
        node_shingles = materialize_temp(_compute_node_shingles(nodes, texts, width))
        hubs = materialize_temp(
            _compute_prefix_hubs(node_shingles, nodes, percent, materialize_temp)
        )
        representatives = materialize_temp(_collapse_equivalent_nodes(hubs))
        members = _assign_buckets(representatives, percent, materialize_temp)
        node_shingles, _ = split_by_bitmap_filter(
            node_shingles, representatives, "node"
        )
        if every_link:
            links = materialize_temp(
                _verify_candidate_pairs(
                    members, "sequence(0, blocks - 1)", node_shingles, percent
                )
            )
        else:
            links = _find_spanning_links(
                materialize_temp(members), node_shingles, percent, materialize_temp
            )
        links = links.union(
            materialize_temp(
                _expand_equivalent_links(
                    hubs, representatives, links, percent, materialize_temp
                )
            )
        )
        assignments = skew_join(
            signatures.drop("screened"),
            materialize_temp(_verdicts(nodes, links, materialize_temp)),
            "set_key",
            "copies",
            "left",
        )
        return materialize(
            assignments.selectExpr(
                "source",
                "first_source",
                "n_shingles",
                "coalesce(first_source.doc_id, source.doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def _compute_signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's id, shingle count, 128-bit set key, and shingles within the screened hash range."""
    screened_fraction = min((100 - percent) / 100 * _SCREEN_MARGIN, 1)
    max_screened_hash = max(int(screened_fraction * 2**64), 1) - 2**63 - 1

    def compute_batch_signatures(batch: pa.StringArray) -> pa.StructArray:
        shingles, offsets = flatten_lists(shingle_sets(batch, width))
        keys = [
            xxhash.xxh3_128_digest(doc_shingles.tobytes())
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        is_screened = shingles <= max_screened_hash
        columns = [
            np.diff(offsets),
            keys,
            build_list_array(
                shingles[is_screened], counts_to_offsets(is_screened)[offsets]
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_key", "screened"]
        )

    signature_col = apply_text_udf(
        texts.sparkSession,
        compute_batch_signatures,
        "n_shingles long, set_key binary, screened array<long>",
    )
    signatures = texts.select(
        _source_row_key().alias("source"), signature_col.alias("facts")
    )
    return signatures.select(
        monotonically_increasing_id().alias("row"), "source", "facts.*"
    )


def _select_candidate_nodes(rows: DataFrame, percent: int) -> DataFrame:
    """Return one node per distinct set, pruning sets with enough unique shingles to fill a prefix."""
    by_shingle = rows.select("row", explode("screened").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        expr("max(row) AS row"), expr("count(*) AS holders")
    ).where("holders = 1")
    with_unique_counts = rows.where("n_shingles > 0").join(
        unique_shingles.groupBy("row").count(), "row", "left"
    )
    candidates = with_unique_counts.where(
        f"100 * coalesce(count, 0) <= {100 - percent} * n_shingles"
    )
    return candidates.groupBy("set_key", col("n_shingles").alias("size")).agg(
        expr("min(row) AS node"),
        expr("count(*) AS copies"),
        _first("source").alias("source"),
    )


def _first(source: str) -> Column:
    return expr(f"min_by({source}, struct({source}.doc_id IS NULL, {source}))")


def _compute_node_shingles(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Compute each node's full shingle set. Recomputing these few is cheaper than storing a set for every document."""
    candidates, _ = split_by_bitmap_filter(texts, nodes.select("source.doc_id"))
    # A string join key needs no further cast, so the deduplication and the join share one shuffle.
    deduplicated = candidates.select(
        _source_row_key().cast("string").alias("source"), "text"
    ).dropDuplicates(["source"])
    node_texts = deduplicated.join(
        nodes.withColumn("source", col("source").cast("string")), "source"
    )
    shingles = apply_text_udf(
        texts.sparkSession, partial(shingle_sets, width=width), "array<long>"
    )
    return node_texts.select("node", shingles.alias("shingles"))


def _compute_prefix_hubs(
    node_shingles: DataFrame,
    nodes: DataFrame,
    percent: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return the equivalence class (``kind``) and prefix hubs of nodes whose rarest-first prefix has a shared shingle.

    A shingle's hub is the smallest node containing it. Nodes that share a prefix shingle also share its hub.
    Near duplicates have hundreds of prefix shingles but few hubs, so they are compared in few buckets.
    """
    postings = node_shingles.select("node", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        expr("count(*) AS holders"), expr("min(node) AS hub")
    )
    shared_postings = skew_join(
        postings,
        materialize_temp(shingle_stats.where("holders > 1")),
        "shingle",
        "holders",
    )
    # Shingles are ordered by frequency, hub and hash. In reverse order, the prefix starts at ``percent`` of the set size.
    descending_window = Window.partitionBy("node").orderBy(desc("holders"), desc("hub"))
    return (
        shared_postings.groupBy("node", "holders", "hub")
        .agg(expr("count(*) AS shingles"), expr("bit_xor(shingle) AS checksum"))
        .join(nodes.select("node", "size", "copies"), "node")
        .withColumn("rank", F.sum("shingles").over(descending_window))
        .groupBy("node", "size", "copies")
        .agg(
            expr(
                "struct(size, max(rank) AS shared, min(hub) AS hub, bit_xor(checksum) AS checksum) AS kind"
            ),
            expr(
                f"collect_set(hub) FILTER (WHERE 100 * rank >= {percent} * size) AS hubs"
            ),
        )
        .where("size(hubs) > 0")
    )


def _collapse_equivalent_nodes(hubs: DataFrame) -> DataFrame:
    """Collapse each equivalence class to one node, summing ``copies``. Its members overlap any other set equally."""
    representatives = hubs.groupBy("kind").agg(
        expr("min(node) AS node"),
        expr("count(*) AS twins"),
        expr("sum(copies) AS copies"),
        expr("any_value(hubs) AS hubs"),
    )
    return representatives.select("*", "kind.size", "kind.shared")


def _expand_equivalent_links(
    hubs: DataFrame,
    representatives: DataFrame,
    links: DataFrame,
    percent: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Propagate each representative's links to its class, and link the members if they meet the similarity threshold."""
    with_link_counts = representatives.where("twins > 1").join(
        _count_links(links), "node", "left"
    )
    class_links = with_link_counts.selectExpr(
        "kind",
        "twins",
        "node AS other",
        "coalesce(links, 0) AS outside",
        f"if(100 * shared >= {percent} * (2 * size - shared), copies, NULL) AS inside",
    )
    class_members = skew_join(
        hubs.select("kind", "node", "copies"),
        materialize_temp(class_links),
        "kind",
        "twins",
    )
    member_links = class_members.withColumn(
        "links", expr("if(node = other, 0, outside) + coalesce(inside - copies, 0)")
    )
    return member_links.where("links > 0").select("node", "other", "links")


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("links").alias("links"))


def _assign_buckets(
    hubs: DataFrame, percent: int, materialize_temp: Materializer
) -> DataFrame:
    """Return one row per node and bucket, with the bucket's number of ``blocks`` and the node's assigned ``block``.

    Buckets are keyed by hub and size band. A node is assigned to its own band (``at_home``) and those of smaller
    candidates. Its shared shingle count caps the size of a match, so it skips buckets whose sets are all too large.
    """
    own_band = "floor(2 * log2(size))"
    lowest_band = f"floor(2 * log2(({percent} * size + 99) div 100))"
    members = (
        hubs.withColumn("hub", explode("hubs"))
        .withColumn("band", expr(f"explode(sequence({lowest_band}, {own_band}))"))
        .selectExpr(
            "node",
            "size",
            "shared",
            "struct(hub, band) AS bucket",
            f"band = {own_band} AS at_home",
        )
    )
    bucket_stats = members.groupBy("bucket").agg(
        expr("count(*) AS members"),
        expr("min(size) FILTER (WHERE at_home) AS smallest"),
        expr(f"ceil(sum({_block_fraction_sql()})) AS blocks"),
    )
    return (
        skew_join(
            members,
            materialize_temp(bucket_stats.where("members > 1")),
            "bucket",
            "members",
        )
        .where(f"100 * shared >= {percent} * (size + smallest - shared)")
        .join(hubs.select("node", "copies", "hubs"), "node")
        .withColumn("block", expr("pmod(xxhash64(node, bucket), blocks)"))
    )


def _block_fraction_sql() -> str:
    return f"least(greatest(size / {BLOCK_SHINGLES}, 1 / {BLOCK_SETS}), 1)"


def _verify_candidate_pairs(
    members: DataFrame, target_blocks_sql: str, node_shingles: DataFrame, percent: int
) -> DataFrame:
    """Find links by comparing each member's block with the blocks in the SQL array expression ``target_blocks_sql``."""
    return (
        members.join(node_shingles, "node")
        .withColumn("facing", explode(expr(target_blocks_sql)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select(
            "bucket",
            "low",
            "high",
            "node",
            "block",
            "at_home",
            "hubs",
            "copies",
            "shingles",
        )
        .groupBy("bucket", "low", "high")
        .applyInArrow(
            lambda tile: link_tile(tile, percent), "node long, other long, links long"
        )
    )


def _find_spanning_links(
    members: DataFrame,
    node_shingles: DataFrame,
    percent: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    First compare each block with itself and its binary tree neighbours, which takes linear time and connects most of
    a large near-duplicate cluster. Then compare only the nodes outside a bucket's largest component with every block.
    """
    tree_neighbours_sql = "filter(array_distinct(array(block, (block - 1) div 2, 2 * block + 1, 2 * block + 2)), b -> b < blocks)"
    links = materialize_temp(
        _verify_candidate_pairs(members, tree_neighbours_sql, node_shingles, percent)
    )
    large_bucket_members = members.where("blocks > 2")
    if large_bucket_members.isEmpty():
        return links
    large_bucket_members = materialize_temp(
        _with_roots(large_bucket_members, links, materialize_temp)
    )
    component_sizes = large_bucket_members.groupBy("bucket", "root").agg(
        expr(f"sum({_block_fraction_sql()}) AS share"), count("*").alias("n")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        expr("sum(n) AS crowd"),
        expr("max_by(root, share) AS main_root"),
        expr("ceil(sum(share) - max(share)) AS stray_blocks"),
    )
    # Reassign nodes outside the largest component to new blocks, numbered after the existing ones.
    reassigned = skew_join(
        large_bucket_members,
        materialize_temp(bucket_stats.where("stray_blocks > 0")),
        "bucket",
        "crowd",
    ).withColumn(
        "block",
        expr(
            "if(root = main_root, block, blocks + pmod(xxhash64(node), stray_blocks))"
        ),
    )
    target_blocks_sql = (
        "sequence(if(root = main_root, blocks, 0), blocks + stray_blocks - 1)"
    )
    return links.union(
        materialize_temp(
            _verify_candidate_pairs(
                reassigned, target_blocks_sql, node_shingles, percent
            )
        )
    )


def _with_roots(
    nodes: DataFrame, links: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    return nodes.join(
        connected_components(links, materialize_temp), "node", "left"
    ).withColumn("root", coalesce("root", "node"))


def _verdicts(
    nodes: DataFrame, links: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Return the link count and the component's first source row for each set that has a duplicate or a link."""
    with_link_counts = nodes.join(_count_links(links), "node", "left")
    linked = with_link_counts.withColumn(
        "n_links", expr("copies - 1 + coalesce(links, 0)")
    ).where("n_links > 0")
    nodes_with_roots = materialize_temp(_with_roots(linked, links, materialize_temp))
    components = nodes_with_roots.groupBy("root").agg(
        _first("source").alias("first_source"), expr("count(*) AS nodes")
    )
    return skew_join(
        nodes_with_roots, materialize_temp(components), "root", "nodes"
    ).select("set_key", "copies", "n_links", "first_source")
