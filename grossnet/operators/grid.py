"""Dense report grids: every category of a domain for every year that occurs.

Grouping on a category domain reports categories that sold nothing as 0.  The
grid is built without a cross join: the years that occur are gathered by a
scalar subquery (a handful of values, bounded by the calendar) and exploded
against the category domain, then the aggregates are left-joined onto it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def year_grid(domain: DataFrame, domain_col: str, years_from: DataFrame,
              year_col: str = "fiscal_year") -> DataFrame:
    """Distinct non-null ``domain_col`` values x the distinct years of ``years_from``."""
    years = (years_from.select(year_col).where(F.col(year_col).isNotNull())
             .agg(F.sort_array(F.collect_set(year_col)).alias("years")))
    cats = domain.select(domain_col).where(F.col(domain_col).isNotNull()).distinct()
    return cats.select(domain_col, F.explode(years.scalar()).alias(year_col))


def fill_grid(grid: DataFrame, values: DataFrame, keys: list[str],
              measures: list[str], fill: float = 0.0) -> DataFrame:
    """Left-join aggregated ``values`` onto ``grid`` and fill missing measures."""
    joined = grid.join(values, keys, "left")
    return joined.select(*keys, *[F.coalesce(F.col(m), F.lit(fill)).alias(m)
                                  for m in measures])
