"""Grouped list aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_concat(df: DataFrame, keys: list[str], value: str, separator: str = ",",
                   list_name: str = "values", count_name: str = "value_count") -> DataFrame:
    """Per group of ``keys`` (rows with a null key are left out): the distinct
    non-null ``value`` texts joined with
    ``separator`` in ascending code-point order, and how many were joined.

    The values are de-duplicated by a distinct (a shuffle with map-side
    combining) before the list is built, so a group ships each value once.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, value]])
    pairs = df.select(*keys, value).where(complete).distinct()
    joined = F.expr(f"listagg(`{value}`, '{separator}') WITHIN GROUP (ORDER BY `{value}`)")
    return pairs.groupBy(*keys).agg(joined.alias(list_name),
                                    F.count("*").cast("int").alias(count_name))
