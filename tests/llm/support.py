"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = (
    "Body",
    "bits",
    "content",
    "count",
    "document",
    "facts",
    "failure_bits",
    "ids",
    "kept",
    "label",
    "length",
    "n_words",
    "node",
    "pii",
    "pool",
    "restored",
    "row",
    "score",
    "shard",
    "size",
    "slot",
    "source",
    "word",
    "odd.name",
)

_SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
    "wen",
    "zar",
    "ül",
)


def generate_text(seed: int, word_count: int) -> str:
    """Generate deterministic synthetic text with a few sentences per line."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=word_count - 1)
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[Document]:
    """Return rows covering null and empty values, duplicate rows and IDs, extreme IDs, unusual characters and long texts."""
    duplicate_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "One"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, duplicate_text.replace(" ", " \n\t")),
        (None, duplicate_text),
        (None, generate_text(2, 30)),
        (None, None),
        (8, generate_text(3, 30)),
        (8, generate_text(4, 30)),
        (
            9,
            "É é İ ß   no break   \x00 \x1c 👓👓 中文没有空格 <|endoftext|> é it's  \n\n done ",
        ),
        (-(2**63), generate_text(5, 30_000)),
        (2**63 - 1, "x" * 20_000),
        (10, "la " * 5_000),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame of up to three partitions, by default with extra columns that test for name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).coalesce(3)
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CLASHING_NAMES if clashing)
    )


def write_corpus(output_dir: Path, rows: list[Document], labels: list[tuple]) -> str:
    """Write documents and ``(doc_id, quality, toxic)`` labels as Parquet and return the directory path."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [len(text) if text else None for _, text in rows], pa.int64()
        ),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CLASHING_NAMES
        },
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    label_records = [dict(zip(schema.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, schema), output_dir / "labels.parquet"
    )
    return str(output_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def by_id(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0
