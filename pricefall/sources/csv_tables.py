"""Read and write tables as CSV directories that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Use RFC 4180 quoting, preserve whitespace and keep microsecond timestamp precision.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so cap their size instead.
RECORDS_PER_FILE = 500_000

# An unquoted empty field always reads as null. A sentinel absent from the data preserves quoted empty strings.
_NULL_SENTINEL = "\0null\0"

_LIST_ITEM_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|null)"""
_LIST_PATTERN = (
    rf"\A\s*\[\s*(?:{_LIST_ITEM_PATTERN}\s*(?:,\s*{_LIST_ITEM_PATTERN}\s*)*+)?\]\s*\z"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that have headers. Nulls are written as empty fields and arrays as JSON.

    Sort order is preserved when the files are read in filename order.
    """
    serialized_df = df.withColumns(
        {name: to_json(name) for name in _get_array_columns(df.schema)}
    )
    writer = serialized_df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, mode="overwrite", header=True, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files with an explicit schema. A header mismatch or malformed value fails the job.

    For potentially malformed files, see :mod:`pricefall.sources.csv_lines`.
    """
    reader = spark.read.schema(to_csv_schema(schema)).options(
        **CSV_OPTIONS, nullValue=_NULL_SENTINEL
    )
    df = reader.csv(
        path, header=True, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return with_parsed_lists(df, schema)


def to_csv_schema(schema: StructType) -> StructType:
    """Return a CSV-compatible schema with array fields replaced by string fields."""
    array_columns = _get_array_columns(schema)
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in array_columns
                else field
            )
            for field in schema
        ]
    )


def with_parsed_lists(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse strings like ``['A', "B'c"]`` into arrays, accepting either quote style. Malformed values become null."""
    json_options = {"allowUnquotedControlChars": "true"}
    return df.withColumns(
        {
            name: when(
                col(name).rlike(_LIST_PATTERN),
                from_json(name, "array<string>", json_options),
            )
            for name in _get_array_columns(schema)
        }
    )


def _get_array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]
