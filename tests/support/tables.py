"""Helpers for building and reading small test tables. All names, IDs and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampType

from pricefall.sources import schemas
from pricefall.sources.schemas import Table

ALL_TABLES = (
    *schemas.STAR_TABLES,
    schemas.ORDER_LINES,
    schemas.CONTRACT_UPDATES,
    schemas.REWARD_PROPOSALS,
    schemas.LEDGER_CSV_LINES,
    schemas.DIMENSION_CSV_LINES,
)

# A row is either a mapping (missing columns default to null) or a sequence of values in column order.
Record = Mapping[str, object] | Sequence[object]


def create_arrow_table(table: Table, records: Sequence[Record]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Dates, timestamps and decimals may be passed as strings."""
    mappings = (
        record if isinstance(record, Mapping) else dict(zip(table.columns, record))
        for record in records
    )
    rows = [
        {
            field.name: _cast_value(row.get(field.name), field.dataType)
            for field in table.schema
        }
        for row in mappings
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def create_dataframe(
    spark: SparkSession, table: Table, records: Sequence[Record]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, records), table.schema)


def write_data_dir(data_dir: Path, **records_by_table: Sequence[Record]) -> str:
    """Write every table to ``data_dir`` as Parquet and return its path. Tables with no records are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, records_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def read_deduplicated_sales(data_dir: str) -> list[dict]:
    return list(
        {
            row["transaction_id"]: row for row in read_rows(data_dir, schemas.LEDGER)
        }.values()
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return a table's relative data file paths. Each write uses new file names, so equal sets mean no rewrite."""
    relative_paths = (
        file.relative_to(table_dir) for file in Path(table_dir).rglob("part-*")
    )
    return {str(file) for file in relative_paths if not file.parts[0].startswith("_")}


def sale(
    transaction_id: object, day: date | str = "2025-03-03", **values: object
) -> dict:
    """Build a ledger row, deriving amounts from quantity, prices and discount unless overridden in ``values``."""
    day = _cast_value(day, DateType())
    row = {
        "transaction_id": str(transaction_id),
        "transaction_date": day,
        "product_id": "P1",
        "product_name": "Alpha One",
        "family": "Alpha",
        "lens_type": "Sphere",
        "replacement": "Daily",
        "distributor_id": "D1",
        "distributor_name": "North",
        "distributor_tier": "Tier 1",
        "region": "Coast",
        "quantity_boxes": 1,
        "lenses_per_box": 90,
        "list_price_per_lens": "1.00",
        "discount_pct": "0.10",
        "cogs_per_lens": "0.40",
        "rebate_amount": 0,
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "month_name": f"{day:%b}",
        "posted_at": datetime.combine(day, time(12), UTC),
    } | values
    price, discount, cost = (
        _cast_value(row[name], schemas.RATE)
        for name in ("list_price_per_lens", "discount_pct", "cogs_per_lens")
    )
    total_lenses = row["quantity_boxes"] * row["lenses_per_box"]
    net_price = price * (1 - (discount or 0))
    amounts = {
        "total_lenses": total_lenses,
        "net_price_per_lens": net_price,
        "gross_revenue": total_lenses * price,
        "net_revenue": total_lenses * net_price,
    }
    if cost is not None:
        amounts["total_cogs"] = total_lenses * cost
        amounts["gross_margin"] = total_lenses * (net_price - cost)
        amounts["margin_pct"] = 1 - cost / net_price if net_price else 0
    return amounts | row


def order(
    transaction_id: object, revision: int = 1, day: str = "2026-03-02", **values: object
) -> dict:
    """Build an order line with valid defaults, overridden by ``values``."""
    return {
        "transaction_id": str(transaction_id),
        "revision": revision,
        "transaction_date": day,
        "product_id": "P1",
        "distributor_id": "D1",
        "quantity_boxes": 2,
        "discount_pct": "0.10",
        "redeemed": False,
        "entered_at": f"{day}T09:00:00+00:00",
    } | values


def _cast_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value)).quantize(
            Decimal(1).scaleb(-data_type.scale), ROUND_HALF_UP
        )
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value
