"""Build the six-table star schema from clean orders and the dimension tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from pricefall.operators.orders import price_orders
from pricefall.operators.periods import with_sale_period
from pricefall.plans.ledger_upkeep import get_ledger_table
from pricefall.reports.audits import dataset_profile
from pricefall.session import run_concurrently
from pricefall.sources.parquet import save, table_path
from pricefall.sources.schemas import BUILT_LEDGER, DIMENSIONS, Table
from pricefall.sources.star import Star


def write_star(classified_orders: DataFrame, dimensions: Star, output_dir: str) -> Star:
    """Price the clean orders and write them with the five dimensions, overwriting any star in ``output_dir``.

    Control totals for the written tables are saved to ``profile.json`` in the same directory.
    """
    spark = dimensions.spark

    def write_ledger() -> None:
        sales = price_orders(
            classified_orders.where("outcome = 'clean'"), dimensions.promotions
        )
        get_ledger_table(
            spark, table_path(output_dir, BUILT_LEDGER), BUILT_LEDGER.schema
        ).overwrite(with_sale_period(sales))

    def write_dimension(table: Table) -> None:
        save(table.require(dimensions.read(table)), table_path(output_dir, table))

    run_concurrently(
        spark, write_ledger, *(partial(write_dimension, table) for table in DIMENSIONS)
    )
    star = Star.from_parquet(spark, output_dir)
    dataset_profile(star).write.json(
        f"{output_dir}/profile.json", mode="overwrite", ignoreNullFields=False
    )
    return star
