"""Numeric column expressions.

Two rounding rules are in play. Prices and rates computed in flight round in
double arithmetic with halves to even (scale, ``rint``, unscale), which is what
array libraries do. Values stored as decimals round half away from zero from
their shortest decimal form, which is what Spark's double-to-decimal cast does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Scale by 10^digits in double arithmetic, round to an integer with halves
    to even, and scale back: 2.675 gives 2.68, 0.125 gives 0.12."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def to_decimal(c, precision: int, scale: int) -> Column:
    """Double to ``decimal(precision, scale)``, half away from zero; NaN and values
    too large for the type become NULL (see :func:`decimal_overflows`)."""
    return nan_to_null(c).try_cast(T.DecimalType(precision, scale))


def decimal_overflows(c, precision: int, scale: int) -> Column:
    """True when a non-NULL, non-NaN value does not fit ``decimal(precision, scale)``."""
    c = col_(c)
    return (c.isNotNull() & ~F.isnan(c)
            & c.try_cast(T.DecimalType(precision, scale)).isNull())
