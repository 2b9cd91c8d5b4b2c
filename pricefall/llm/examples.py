"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from pricefall.llm.runtime import sanitize_text


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null id or a label other than 0 or 1 are ignored.
    Conflicting labels for an id resolve to 1, and conflicting texts to the last in sort order. The sampled
    labels are broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    deduplicated_labels = matched_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
