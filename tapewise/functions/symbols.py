"""Ticker normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a typed or vendor ticker: space and tab.
TICKER_PADDING = " \t"


def canonical_symbol(col: Column | str) -> Column:
    """Strip spaces and tabs at both ends, then upper-case (inner characters kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.btrim(c, F.lit(TICKER_PADDING)))
