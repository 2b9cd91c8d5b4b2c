"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from pricefall.llm.corpus import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    TOXICITY,
    read_documents,
)
from pricefall.llm.exact_dedup import drop_exact_duplicates
from pricefall.llm.jaccard import drop_near_duplicates
from pricefall.llm.packing import chunk_documents, pack_chunks
from pricefall.llm.pii import redact_pii
from pricefall.llm.tokenizer import resolve_tokenizer_path
from pricefall.llm.toxicity import ToxicityModel, drop_toxic
from pricefall.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop documents with toxicity probability over 0.5."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, TOXICITY.training_labels(spark, sf_dir))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (75% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    text_length = zeroifnull(length("text"))
    redacted = redact_pii(docs.withColumn("n_chars", col("n_chars") - text_length))
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token IDs, their checksum, and sequence position."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
