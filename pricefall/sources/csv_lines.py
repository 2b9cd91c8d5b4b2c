"""Strict parsing of potentially malformed CSV files with one record per line.

Spark's CSV reader is too permissive for a ledger: it accepts unclosed quotes, rounds excess decimal places and
reads ``1e3`` as a number. Only lines that match a regex derived from the declared schema are passed to it.
Invalid lines retain their raw text and are tagged with a rejection reason.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, from_csv, isnull, lit, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from pricefall.sources import files
from pricefall.sources.csv_tables import CSV_OPTIONS, to_csv_schema, with_parsed_lists
from pricefall.sources.schemas import Table
from pricefall.sources.scratch import materialize

# The quantifiers are possessive so that very long lines neither backtrack nor overflow the stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_FIELD_END_PATTERN = r"(?:,|\z)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into ``line_id``, ``file_name``, ``line_text`` and ``file_path`` columns.

    ``line_id`` increases monotonically within each file, even when the file is split across tasks. For part
    files written by Spark, ``file_name`` is the name of the parent directory.
    """
    # Each line is at least one byte, so IDs starting at a block's byte offset never overlap with the next block.
    row_index_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    parent_dir_expr = "split_part(_metadata.file_path, '/', -2)"
    return spark.read.text(path).selectExpr(
        f"_metadata.file_block_start + {row_index_expr} AS line_id",
        f"if(startswith(_metadata.file_name, 'part-'), {parent_dir_expr}, _metadata.file_name) AS file_name",
        "value AS line_text",
        "_metadata.file_path AS file_path",
    )


def read_folder_lines(
    spark: SparkSession, folder: str, pattern: str, tables: Iterable[Table]
) -> DataFrame:
    """Read lines from files in ``folder`` matching ``pattern``. ``all_columns`` flags files with a full table header."""
    if not fnmatch.filter(files.list_names(spark, folder), pattern):
        raise FileNotFoundError(f"There is no file {pattern} in {folder}.")
    lines = read_lines(spark, f"{folder}/{pattern}")
    full_headers = [
        ",".join(table.columns) for table in tables if table.delivered != table.schema
    ]
    header_matches = lines.where(col("line_text").isin(full_headers)).selectExpr(
        "file_path", "true AS all_columns"
    )
    full_schema_files = materialize(header_matches.distinct())
    if full_schema_files.isEmpty():
        return lines.withColumn("all_columns", lit(False))
    return (
        read_lines(spark, f"{folder}/{pattern}")
        .join(full_schema_files, "file_path", "left")
        .fillna({"all_columns": False})
    )


def normalize_table_lines(lines: DataFrame) -> DataFrame:
    """Align a stored table of raw lines with the output schema of :func:`read_folder_lines`."""
    return lines.selectExpr("*", "file_name AS file_path", "false AS all_columns")


def parse_table(lines: DataFrame, table: Table, required: tuple[str, ...]) -> DataFrame:
    """Apply :func:`parse_lines` using each source file's schema. Columns missing from a file are null."""
    if table.delivered == table.schema:
        return parse_lines(lines, table.schema, required)
    delivered_schema_df = parse_lines(
        lines.where("NOT all_columns"), table.delivered, required
    )
    full_schema_df = parse_lines(lines.where("all_columns"), table.schema, required)
    return delivered_schema_df.unionByName(full_schema_df, allowMissingColumns=True)


def parse_lines(
    lines: DataFrame, schema: StructType, required: tuple[str, ...]
) -> DataFrame:
    """Drop empty and header lines, then add ``reason`` and the schema's typed columns.

    ``reason`` is null for valid lines. For invalid lines it holds the first validation error, and the typed
    columns are null. ``required`` lists the fields that must not be empty.
    """
    line_text = col("line_text")
    patterns = {
        field.name: _field_pattern(field, field.name in required) for field in schema
    }
    cast_exprs = {
        f.name: f"try_cast(fields.{f.name} AS {f.dataType.simpleString()})"
        for f in to_csv_schema(schema)
    }
    # Casting catches errors that the regex cannot, such as 30 February or integer overflow.
    cast_errors = (
        expr(
            f"if(fields.{field.name} IS NOT NULL AND {cast_exprs[field.name]} IS NULL, 'bad {field.name}', NULL)"
        )
        for field in schema
        if isinstance(field.dataType, DateType | TimestampType | IntegralType)
    )
    well_formed_text = when(
        line_text.rlike(rf"\A{','.join(patterns.values())}\z"), line_text
    )
    parsed_df = (
        lines.where(~line_text.isin("", ",".join(schema.names)))
        .withColumn(
            "fields",
            from_csv(
                well_formed_text,
                ", ".join(f"{name} string" for name in schema.names),
                CSV_OPTIONS,
            ),
        )
        .withColumn(
            "reason",
            coalesce(
                when(isnull("fields"), _rejection_reason(line_text, patterns)),
                *cast_errors,
            ),
        )
    )
    typed_columns = (
        f"if(reason IS NULL, {cast_expr}, NULL) AS {name}"
        for name, cast_expr in cast_exprs.items()
    )
    return with_parsed_lists(
        parsed_df.selectExpr(*lines.columns, "reason", *typed_columns), schema
    )


def _field_pattern(field: StructField, required: bool) -> str:
    """Build a regex for quoted or unquoted field values that can be cast without rounding or ambiguity."""
    data_type = field.dataType
    if isinstance(data_type, DateType):
        pattern = r"(?!0000)\d{4}-\d\d-\d\d"
    elif isinstance(data_type, IntegralType):
        pattern = r"-?\d++"
    elif isinstance(data_type, DecimalType):
        pattern = rf"-?(?=\d)0*+\d{{0,{data_type.precision - data_type.scale}}}+(?:\.\d{{1,{data_type.scale}}}+0*+)?+"
    else:
        return (
            rf'(?!(?:"")?{_FIELD_END_PATTERN}){_FIELD_PATTERN}'
            if required
            else _FIELD_PATTERN
        )
    return (
        rf'(?>{pattern}|"{pattern}")' if required else rf'(?>{pattern}|"{pattern}"|""|)'
    )


def _rejection_reason(line_text: Column, patterns: Mapping[str, str]) -> Column:
    """Return a line's first validation error. These extra checks run only on lines that fail the full-line regex."""
    checks = {
        "bad quoting": rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z",
        "wrong field count": rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(patterns) - 1}}}+\z",
    }
    for index, (name, pattern) in enumerate(patterns.items()):
        if pattern != _FIELD_PATTERN:
            checks[f"bad {name}"] = (
                rf"\A(?:{_FIELD_PATTERN},){{{index}}}+{pattern}{_FIELD_END_PATTERN}"
            )
    return coalesce(
        *(when(~line_text.rlike(regex), reason) for reason, regex in checks.items())
    )
