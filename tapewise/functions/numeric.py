"""Numeric parsing and the decimal rounding rule used by every reported metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else (NaN, infinity, hex, suffixes) is not one.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHITESPACE = " \t\n\r\f\u000b"
_MAX_DOUBLE = 1.7976931348623157e308
_SPLITTER = 134217729.0  # 2^27 + 1
_TWO_POW_52 = 4503599627370496.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(col: Column | str) -> Column:
    """Text to DOUBLE; null for null, empty, NaN, infinity or any non-decimal text."""
    text = F.btrim(_col(col), F.lit(_WHITESPACE))
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    # the pattern already rules out NaN and infinity words; this drops overflow to infinity
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def finite(col: Column | str) -> Column:
    """Null out NaN and infinities so that only real numbers flow on."""
    c = _col(col)
    return F.when(F.abs(c) <= F.lit(_MAX_DOUBLE), c)


def _split(value: float) -> tuple[float, float]:
    """Veltkamp split of a double into high and low halves of 26 significant bits each."""
    c = _SPLITTER * value
    high = c - (c - value)
    return high, value - high


def round_half_even(col: Column | str, places: int) -> Column:
    """Nearest ``places``-decimal value to the double's exact binary value, ties to even.

    Spark's ``round``/``bround`` and Java's formatters round the double's shortest
    decimal text, so 2.675 (really 2.67499...) would go up. Here the product
    x * 10^places is carried as a rounded double plus its exact error (Dekker's
    two-product, built from plain multiplications), the fraction is compared with
    one half exactly, and the chosen integer is divided back, which IEEE
    division rounds correctly. All of it is ordinary column arithmetic.
    """
    x = _col(col)
    scale = 10.0 ** places
    s_high, s_low = _split(scale)
    product = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    x_high = c - (c - x)
    x_low = x - x_high
    error = ((x_high * F.lit(s_high) - product) + x_high * F.lit(s_low) + x_low * F.lit(s_high)) \
        + x_low * F.lit(s_low)
    floor = F.floor(product).cast("double")
    excess = (product - floor - F.lit(0.5)) + error
    odd = F.pmod(floor, F.lit(2.0)) == F.lit(1.0)
    up = (excess > 0) | ((excess == 0) & odd)
    rounded = (floor + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)
    whole = F.abs(product) >= F.lit(_TWO_POW_52)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(whole | F.isnan(x), x).otherwise(rounded) + F.lit(0.0)


def integer_part(col: Column | str) -> Column:
    """Truncate toward zero to BIGINT (null stays null)."""
    return _col(col).try_cast("long")
