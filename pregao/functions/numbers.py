"""Parsers for the numbers of the snapshot feeds.

All of them are plain Catalyst expressions (``translate``, ``regexp_replace``,
``rlike``, ``try_cast``), so they stay inside whole-stage code generation and
never fail a job on bad text: unreadable input becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A decimal number after the weight clean-up: optional leading minus, digits with
# at most one dot, at least one digit.
_WEIGHT_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A plain number with dot decimals, optional sign and exponent, blanks around.
_PLAIN_NUMBER = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"

DEFAULT_WEIGHT = 1.0
DEFAULT_QUANTITY = 1000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(c: Column) -> Column:
    """NULL for NaN and infinities, so they never rank above a threshold."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)


def _plain(text: Column) -> Column:
    """Finite double of a plain number text, else NULL.

    The cast and the pattern test sit in the first condition, which always
    runs, so code generation evaluates each of them once per row.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_weight(c: Column | str, default: float | None = DEFAULT_WEIGHT) -> Column:
    """Brazilian weight text to double.

    NULL gives ``default``. Otherwise every comma becomes a dot, every character
    other than ASCII digits, ``.`` and ``-`` is dropped and the rest must be a
    decimal number (``' 12,5 %'`` is 12.5, ``'1e3'`` is 13); anything else is NULL.
    The default never applies to unreadable text.
    """
    c = _col(c)
    cleaned = F.regexp_replace(F.translate(c, ",", "."), r"[^0-9.\-]", "")
    # Only digits, dots and minus signs remain, and on such text the double
    # cast accepts exactly the decimal numbers (_WEIGHT_TEXT), so no regex
    # check is needed here.
    parsed = cleaned.try_cast("double")
    return F.when(c.isNull(), F.lit(default).cast("double")).otherwise(parsed)


def parse_quantity(c: Column | str, default: float | None = DEFAULT_QUANTITY) -> Column:
    """Brazilian quantity text to double.

    NULL gives ``default``. Otherwise dots (thousands) are removed, commas become
    dots, and the rest, blanks around ignored, must be a number with optional
    sign and exponent (``'600.000.000'`` is 6e8, ``'2.000,5'`` is 2000.5,
    ``'3.5'`` is 35). Nothing else is stripped; NaN and infinities are NULL.
    """
    c = _col(c)
    cleaned = F.translate(F.replace(c, F.lit("."), F.lit("")), ",", ".")
    return F.when(c.isNull(), F.lit(default).cast("double")).otherwise(_plain(cleaned))


def coerce_number(c: Column | str) -> Column:
    """Dot-decimal text to double, not locale-aware; bad values and NULL give NULL.

    ``'23.45'``, ``' 12 '``, ``'1e3'`` read; ``'12,34'``, ``'1.234.567'``, ``'n/d'``
    and ``'NaN'`` do not.
    """
    return _plain(_col(c))


def _numeric(c: Column, default: float) -> Column:
    """A typed number as double: NULL gives the default, NaN gives NULL."""
    d = c.cast("double")
    return F.when(c.isNull(), F.lit(default)).otherwise(_finite(d))


def weight_value(name: str, dtype: DataType) -> Column:
    """Weight of column ``name``: text through :func:`parse_weight`, numbers cast."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, NumericType):
        return _numeric(c, DEFAULT_WEIGHT)
    if not isinstance(dtype, StringType):
        c = c.cast("string")
    return parse_weight(c)


def quantity_value(name: str, dtype: DataType) -> Column:
    """Quantity of column ``name``: text through :func:`parse_quantity`, numbers cast."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, NumericType):
        return _numeric(c, DEFAULT_QUANTITY)
    if not isinstance(dtype, StringType):
        c = c.cast("string")
    return parse_quantity(c)
