"""Query discovery and lookup of reference SQL, where available."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "dashboard", "models", "streaming")

Query = Callable[..., DataFrame]


def queries(packages: Sequence[str] = PACKAGES) -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module. All take a session and a data directory."""
    modules = [import_module(f"pricefall.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query, name: str | None = None) -> str | None:
    """Return the DuckDB reference SQL for a query with its default parameters, or ``None`` if there is none.

    The SQL favors clarity over speed and shares no code with the query, so tests can compare the two.
    For estimates and models, it covers only the exact part of the result and is stored under a separate ``name``.
    """
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{name or query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
