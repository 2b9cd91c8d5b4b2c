"""Explicit schemas for all tables. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(12, 4)


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def delivered(self) -> StructType:
        """The schema of the table's upstream CSV file, which omits ``posted_at`` and ``priority``."""
        return self.pick(
            *(name for name in self.columns if name not in ("posted_at", "priority"))
        )

    def pick(self, *names: str) -> StructType:
        """Return a schema containing only the named columns."""
        return StructType([self.schema[name] for name in names])

    def require(self, df: DataFrame) -> DataFrame:
        """Select the declared columns of ``df``, or raise ``SchemaError`` listing all missing or mistyped columns."""
        actual_types = dict(df.dtypes)
        errors = []
        for field in self.schema:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"column {field.name} ({expected_type}) is missing")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
                )
        if errors:
            raise SchemaError(f"{self.name}: " + "; ".join(errors))
        return df.selectExpr(*self.columns)


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


# One row per priced sale of a product. ``*_pct`` columns hold fractions, and amounts are before rebates.
SALE_SCHEMA = columns(
    transaction_id=TEXT,
    transaction_date=DATE,
    product_id=TEXT,
    product_name=TEXT,
    family=TEXT,
    lens_type=TEXT,
    replacement=TEXT,
    distributor_id=TEXT,
    distributor_name=TEXT,
    distributor_tier=TEXT,
    region=TEXT,
    quantity_boxes=INT,
    lenses_per_box=INT,
    total_lenses=LONG,
    list_price_per_lens=RATE,
    discount_pct=RATE,
    net_price_per_lens=RATE,
    cogs_per_lens=RATE,
    gross_revenue=MONEY,
    net_revenue=MONEY,
    total_cogs=MONEY,
    gross_margin=MONEY,
    margin_pct=RATE,
    rebate_amount=MONEY,
    rebate_promo_id=TEXT,
    month=INT,
    quarter=INT,
    month_name=TEXT,
)

# The posted fact table, and the extended version that this library builds from orders.
LEDGER = Table("fact_transactions", columns(*SALE_SCHEMA, posted_at=TIMESTAMP))
BUILT_LEDGER = Table(
    "fact_transactions",
    columns(*LEDGER.schema, year=INT, eligible_promo_id=TEXT, revision=INT),
)

PRODUCTS = Table(
    "dim_products",
    columns(
        product_id=TEXT,
        product_name=TEXT,
        family=TEXT,
        lens_type=TEXT,
        replacement=TEXT,
        list_price_per_lens=RATE,
        cogs_per_lens=RATE,
    ),
)

DISTRIBUTORS = Table(
    "dim_distributors",
    columns(
        distributor_id=TEXT,
        distributor_name=TEXT,
        tier=TEXT,
        region=TEXT,
        market_share=RATE,
    ),
)

PROMOTIONS = Table(
    "dim_promotions",
    columns(
        promo_id=TEXT,
        promo_name=TEXT,
        eligible_families=ArrayType(TEXT),
        promo_type=TEXT,
        reward_amount=MONEY,
        start_date=DATE,
        end_date=DATE,
        priority=INT,
    ),
)

CONTRACTS = Table(
    "dim_contracts",
    columns(
        contract_id=TEXT,
        distributor_id=TEXT,
        distributor_name=TEXT,
        start_date=DATE,
        end_date=DATE,
        status=TEXT,
        contracted_discount=RATE,
        annual_volume_commitment=LONG,
    ),
)

COMPETITORS = Table(
    "dim_competitors",
    columns(
        product_name=TEXT,
        manufacturer=TEXT,
        lens_type=TEXT,
        replacement=TEXT,
        est_wholesale_price=RATE,
    ),
)

DIMENSIONS = (PRODUCTS, DISTRIBUTORS, PROMOTIONS, CONTRACTS, COMPETITORS)
STAR_TABLES = (LEDGER, *DIMENSIONS)

# Each revision is a full snapshot of the order, and the highest is current. A quantity of zero cancels the order.
ORDER_LINES = Table(
    "order_lines",
    columns(
        transaction_id=TEXT,
        revision=INT,
        transaction_date=DATE,
        product_id=TEXT,
        distributor_id=TEXT,
        quantity_boxes=INT,
        discount_pct=RATE,
        price_uplift=RATE,
        redeemed=BOOLEAN,
        entered_at=TIMESTAMP,
    ),
)

CONTRACT_UPDATES = Table(
    "contract_updates",
    columns(
        *columns(update_id=LONG, changed_at=TIMESTAMP, is_deleted=BOOLEAN),
        *CONTRACTS.schema,
    ),
)

REWARD_PROPOSALS = Table(
    "reward_proposals",
    columns(proposal_id=LONG, promo_id=TEXT, family=TEXT, proposed_reward=MONEY),
)

# Raw CSV files, one row per line; ``line_id`` increases monotonically within a file.
CSV_LINE_SCHEMA = columns(line_id=LONG, file_name=TEXT, line_text=TEXT)
LEDGER_CSV_LINES = Table("fact_csv_lines", CSV_LINE_SCHEMA)
DIMENSION_CSV_LINES = Table("dim_csv_lines", CSV_LINE_SCHEMA)
