"""Entry point for ``python -m pricefall``."""

from pricefall.cli import main

if __name__ == "__main__":
    main()
