"""Corpus table readers and settings shared by the queries and the pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, including any columns beyond ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@dataclass(frozen=True)
class LabelTask:
    """A target column in the ``labels`` table and the fold held out from training."""

    column: str
    folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Return whether a row is in the held-out fold, by the CRC-32 of ``doc_id`` as a string; false for null IDs."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``doc_id`` and ``label`` for the training folds."""
        labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
        return labels_df.where(~self.held_out()).select(
            "doc_id", col(self.column).alias("label")
        )


TOXICITY = LabelTask("toxic", folds=5, held_out_fold=0)
QUALITY = LabelTask("quality", folds=3, held_out_fold=1)
