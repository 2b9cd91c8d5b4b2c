"""Helpers for comparing Spark results against DuckDB reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pricefall import catalog
from pricefall.functions.exact import cast_decimals_to_double


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(conn.sql(sql))


def assert_matches_sql(
    actual_df: DataFrame, query: catalog.Query, data_dir: str
) -> None:
    """Assert that ``actual_df`` matches the result of running the query's reference SQL on ``data_dir``."""
    assert_same_table(
        cast_decimals_to_double(actual_df).toArrow(),
        run_sql(catalog.get_reference_sql(query), data_dir),
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that both tables have the same columns, types and rows. Doubles are compared with a tolerance."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"columns {_column_types(actual)}, not {_column_types(expected)}"
    actual_rows = _to_row_tuples(actual)
    expected_rows = _to_row_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not differences, f"{differences} in {actual_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _to_row_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else str(value) for value in row
    )
    return non_float_key, tuple(
        round(value, 6) for value in row if isinstance(value, float)
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8)
    return a == b
