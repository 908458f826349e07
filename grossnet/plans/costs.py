"""Unit manufacturing cost reports per product category and cost year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.numeric import percent_of
from grossnet.operators.ranking import global_top_n
from grossnet.plans.common import tables
from grossnet.sources.tables import TableSet


def avg_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean unit manufacturing cost per category and cost year.

    Costs are inner-joined to the product dimension (repeated codes on either
    side multiply rows); groups whose costs are all null are omitted.
    """
    return avg_unit_cost_of(tables(spark, root))


def avg_unit_cost_of(t: TableSet) -> DataFrame:
    rows = t["manufacturing_cost"].join(
        t["dim_product"].select("product_code", "category"), "product_code", "inner")
    rows = rows.where(F.col("category").isNotNull() & F.col("cost_year").isNotNull())
    avg = rows.groupBy("category", "cost_year").agg(
        F.avg(F.col("manufacturing_cost").cast("double")).alias("avg_manufacturing_cost"))
    return avg.where(F.col("avg_manufacturing_cost").isNotNull()).select(
        "category", F.col("cost_year").cast("smallint").alias("cost_year"),
        "avg_manufacturing_cost")


def top_unit_costs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n category and cost-year pairs with the highest average unit cost."""
    return top_costs_of(avg_unit_cost(spark, root), n)


def top_costs_of(costs: DataFrame, n: int = 10) -> DataFrame:
    top = global_top_n(costs,
                       [F.col("avg_manufacturing_cost").desc(), F.col("category").asc(),
                        F.col("cost_year").asc()], n)
    return top.select("position", "category", "cost_year", "avg_manufacturing_cost")


def unit_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of the average unit cost per category."""
    avg = avg_unit_cost(spark, root)
    prev = avg.select("category", (F.col("cost_year") + 1).cast("smallint").alias("cost_year"),
                      F.col("avg_manufacturing_cost").alias("_prev"))
    out = avg.join(prev, ["category", "cost_year"], "left")
    return out.select("category", "cost_year", "avg_manufacturing_cost",
                      percent_of(F.col("avg_manufacturing_cost") - F.col("_prev"),
                                 F.col("_prev")).alias("change_pct"))


__all__ = ["avg_unit_cost", "top_unit_costs", "unit_cost_trend"]
