"""Contract selection per distributor: the latest end date takes precedence, with ties broken by the highest id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from pricefall.operators.dedupe import latest_per_key


def get_latest_contracts(contracts: DataFrame) -> DataFrame:
    """Return the latest contract per distributor, so joining to it cannot duplicate sales."""
    return latest_per_key(
        contracts.drop("distributor_name"),
        ["distributor_id"],
        "end_date",
        "contract_id",
    )


def resolve_contract_overlaps(contracts: DataFrame) -> DataFrame:
    """Split each distributor's contracts into non-overlapping date intervals.

    Of the contracts started by a given date, the one that ends last applies, unless it has also expired.
    A running maximum ordered by start date therefore finds it without a self-join.
    """
    window = Window.partitionBy("distributor_id").orderBy("start_date")
    terms_by_start = (
        contracts.where("start_date <= end_date")
        .groupBy("distributor_id", "start_date")
        .agg(expr("max(struct(end_date, contract_id, contracted_discount)) AS terms"))
    )
    intervals = terms_by_start.withColumns(
        {
            "terms": F.max("terms").over(window),
            "next_start": lead("start_date").over(window),
        }
    )
    return intervals.selectExpr(
        "distributor_id",
        "terms.contract_id",
        "terms.contracted_discount",
        "start_date",
        "least(terms.end_date, date_sub(next_start, 1)) AS end_date",
    )
