"""Queries that run each corpus operator on the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from pricefall.llm import pii, quality_rules, sharding
from pricefall.llm.corpus import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    QUALITY,
    SEQUENCE_TOKENS,
    TOXICITY,
    LabelTask,
    read_documents,
)
from pricefall.llm.exact_dedup import find_exact_duplicates
from pricefall.llm.jaccard import jaccard_join
from pricefall.llm.packing import chunk_documents, pack_chunks
from pricefall.llm.quality_classifier import NeighbourClassifier, score_quality
from pricefall.llm.sentence_pieces import encode_pieces
from pricefall.llm.token_store import read_stored_documents, write_token_store
from pricefall.llm.tokenizer import resolve_tokenizer_path
from pricefall.llm.toxicity import ToxicityModel, score_toxicity
from pricefall.sources.scratch import new_scratch_path


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents sharing 75% of their five-word shingles, and return each one's connected component and edges.

    Shingles are ASCII case-insensitive. ``component_id`` is the smallest document id in the component.
    """
    return jaccard_join(read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace, and pick one to keep per group.

    ``keep_id`` is the smallest id in the group. The result also includes a row for each dropped duplicate.
    """
    return find_exact_duplicates(read_documents(spark, data_dir))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text into SentencePiece ids and check whether they decode to the original text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as grammar-compressed shards, read them back, and return each document's offset and checksum.

    Documents are stored in id order, each terminated by token id 2. ``ids_crc32`` is computed over the ids as
    little-endian unsigned 32-bit integers.
    """
    store_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(
        read_documents(spark, data_dir), store_path, tokenizer_path, end_id=2
    )
    return read_stored_documents(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, keeping identical texts in the same shard.

    ``size`` is the text's UTF-8 length plus a separator, and ``law`` names the balancing metric. ``grown_shard``
    is null because adding a shard would move every shard boundary.
    """
    doc_sizes_df = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        sharding.text_group_key().alias("group_key"),
    )
    return sharding.assign_shards(
        doc_sizes_df, num_shards, col("size"), col("group_key")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's metrics, record the quality rules that it fails, and apply the standard policy.

    ``base_failed`` flags texts that every policy rejects: under ten words, or over 20% of words in repeated passages.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    rule_results_df = quality_rules.apply_policy(quality_rules.evaluate_rules(docs))
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rule_results_df.select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 2,048-token sequences, and return each chunk's position and checksum.

    Each document ends with token id 0 and is split only if it exceeds the sequence length.
    """
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = chunk_documents(
        read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deobfuscate each text and score it for toxicity. A fifth of the labels is held out."""
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, TOXICITY.training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, model), TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a nearest-neighbour classifier. A third of the labels is held out."""
    docs = read_documents(spark, data_dir)
    model = NeighbourClassifier.fit(docs, QUALITY.training_labels(spark, data_dir))
    return _select_predictions(score_quality(docs, model), QUALITY)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each text, with counts and a digest for the four base kinds.

    Spans are formatted as ``kind:start:end``, in code points with an exclusive end. The result contains no PII values.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def _select_predictions(scored_df: DataFrame, task: LabelTask) -> DataFrame:
    return scored_df.select(
        "doc_id",
        task.held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )
