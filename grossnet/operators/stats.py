"""Statistics as single aggregations: Pearson correlation and its matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson coefficient; null with fewer than two rows or a constant side."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: correlation of ``x`` and ``y`` over rows where both are set, and
    the number of such rows."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.agg(pearson(F.col(x), F.col(y)).alias("correlation"),
                    F.count("*").alias("pairs"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows (row_variable, column_variable, correlation) for every ordered pair,
    each pair over its complete rows, computed in one aggregation.  The diagonal
    is exactly 1 where the variable varies, null otherwise."""
    aggs, cells = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"c{i}_{j}"
            if i == j:
                sd = F.stddev_samp(F.col(a))
                aggs.append(F.when(sd > 0, F.lit(1.0)).alias(name))
            elif i < j:
                both = F.col(a).isNotNull() & F.col(b).isNotNull()
                aggs.append(pearson(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(name))
            src = f"c{min(i, j)}_{max(i, j)}"
            cells.append(f"'{a}', '{b}', `{src}`")
    return df.agg(*aggs).select(F.expr(
        f"stack({len(cells)}, {', '.join(cells)}) as (row_variable, column_variable, correlation)"))
