"""Numeric helpers: report rounding, safe ratios and unit scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(value, digits: int = 4) -> Column:
    """Round a double the way report tables do: scale, round half to even, unscale.

    Rounding the scaled binary value (rather than its decimal text) keeps
    0.00015 at 0.0001.  Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(_c(value) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def millions(value) -> Column:
    return _c(value) / F.lit(1_000_000.0)


def percent_of(numerator, denominator) -> Column:
    """numerator / denominator * 100; null when the denominator is 0 or null."""
    return F.try_divide(_c(numerator), _c(denominator)) * F.lit(100.0)


def zero_if_invalid(value) -> Column:
    """Replace null, NaN and infinite values with 0."""
    v = _c(value)
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(v)
