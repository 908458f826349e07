"""Conversion of raw tables to their cleaned types, with row-level quarantine.

Each converted column is checked before narrowing: a non-null value that cannot
be converted exactly (a text code that is not an integer, a quantity or year
outside smallint, a code outside int) marks its row as failed.  Nulls never
fail.  Rows are tagged in one pass; kept and quarantined rows are two filters
of the same tagged frame, so every row lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.functions.codes import parse_int_code
from grossnet.sources.schemas import CLEAN_TYPES

FAILURES = "_failures"


def _convert(col: str, source: T.DataType, target: T.DataType) -> Column:
    raw = F.col(col)
    if isinstance(target, T.IntegerType) and isinstance(source, T.StringType):
        return parse_int_code(raw, "int")
    if isinstance(target, (T.ShortType, T.IntegerType)):
        return raw.try_cast(target.simpleString())
    return raw.cast(target)


def tag_failures(df: DataFrame, table: str) -> DataFrame:
    """Cleaned columns plus ``_failures``: (column_name, raw_value) of every
    value that cannot be converted (empty when the row is clean)."""
    targets = CLEAN_TYPES.get(table, {})
    source_types = {f.name: f.dataType for f in df.schema.fields}
    checks, converted = [], {}
    for col, target in targets.items():
        if col not in source_types:
            continue
        conv = _convert(col, source_types[col], target)
        converted[col] = conv
        failed = F.col(col).isNotNull() & conv.isNull()
        checks.append(F.when(failed, F.struct(F.lit(col).alias("column_name"),
                                              F.col(col).cast("string").alias("raw_value"))))
    failures = (F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks
                else F.array().cast("array<struct<column_name:string,raw_value:string>>"))
    out = df.select(*[converted.get(c, F.col(c)).alias(c) for c in df.columns],
                    failures.alias(FAILURES))
    return out


def kept_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size(FAILURES) == 0).drop(FAILURES)


def quarantined_values(tagged: DataFrame, table: str) -> DataFrame:
    """One row per failing value: table_name, column_name, raw_value."""
    return (tagged.where(F.size(FAILURES) > 0)
            .select(F.lit(table).alias("table_name"), F.explode(FAILURES).alias("_f"))
            .select("table_name", "_f.column_name", "_f.raw_value"))
