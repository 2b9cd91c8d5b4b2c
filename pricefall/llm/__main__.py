"""CLI entry point for the corpus queries: ``python -m pricefall.llm``."""

from pricefall import catalog
from pricefall.cli import main

if __name__ == "__main__":
    main(queries=catalog.queries(["llm"]))
