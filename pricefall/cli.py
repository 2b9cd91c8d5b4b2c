"""Command-line interface for running catalog queries or ad hoc SQL against a data directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricefall import catalog
from pricefall.session import build_session
from pricefall.sources import files
from pricefall.sources.csv_tables import write_csv
from pricefall.sources.parquet import save
from pricefall.sources.star import Star

# argparse settings keyed by the query parameter's type annotation. Other types are parsed as strings.
_OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the six star schema tables."""
    Star.from_parquet(spark, data_dir).register_views()
    return spark.sql(statement)


def build_parser(queries: Mapping[str, catalog.Query]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, deriving arguments and options from the query's signature."""
    parser = argparse.ArgumentParser(
        prog="pricefall", description="Run a query on a data folder."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, query in queries.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_OPTION_TYPES.get(
                        parameter.annotation.removesuffix(" | None"), {}
                    ),
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new path for the result: CSV for *.csv, else Parquet",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print without --save"
        )
        subparser.add_argument("--master", help="the Spark master, such as local[8]")
    return parser


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, catalog.Query] | None = None,
) -> None:
    """Parse ``argv`` and run the selected query. ``queries`` defaults to the pricing queries and ``sql``."""
    options = vars(
        build_parser(queries or {**catalog.queries(), "sql": sql}).parse_args(argv)
    )
    query, output_path, num_rows, master = (
        options.pop(name) for name in ("query", "save", "rows", "master")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricefall").setLevel(logging.INFO)
    spark = build_session(master)
    if output_path and files.exists(spark, output_path):
        raise SystemExit(f"{output_path} exists already. Give --save a new path.")
    result = query(spark, **options)
    if output_path is None:
        result.show(num_rows, truncate=False)
    elif output_path.endswith(".csv"):
        write_csv(result, output_path)
    else:
        save(result, output_path)
