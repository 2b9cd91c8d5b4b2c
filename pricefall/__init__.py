"""Price, rebate and sales-channel analytics on Apache Spark."""

from pricefall.session import build_session
from pricefall.sources.star import Star

__all__ = ["Star", "build_session"]
