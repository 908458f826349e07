"""Top-n and ranking helpers.

``top_n_per_group`` filters on ``row_number`` so Spark plans a
WindowGroupLimit: each partition keeps only its local top rows before the
window shuffle, so a large group never moves whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.session import new_run_dir


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column], n: int,
                    position: str | None = "position") -> DataFrame:
    """At most ``n`` rows per group in the given total order (first rows win ties)."""
    w = Window.partitionBy(*by).orderBy(*order)
    name = position or "_position"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if position else out.drop(name)


def dense_rank_desc(df: DataFrame, by: list[str], measure: str,
                    name: str = "rank", dtype: str = "tinyint") -> DataFrame:
    """Dense rank of ``measure`` within each group, largest first, from 1."""
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.dense_rank().over(w).cast(dtype))


def global_top_n(df: DataFrame, order: list[Column], n: int,
                 position: str = "position") -> DataFrame:
    """The first ``n`` rows overall with their 1-based position.

    ``orderBy().limit()`` becomes TakeOrderedAndProject: every partition keeps
    its own top ``n`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w))


def rank_in_groups(df: DataFrame, by: list[str], order: list[Column], name: str = "rank",
                   partitions: int | None = None) -> DataFrame:
    """1-based position of every row within its group under a total ``order``.

    A window partitioned by ``by`` would sort each whole group in one task.
    Here the rows are range-partitioned on (group, order) instead, so a large
    group is spread over consecutive partitions; each partition numbers its own
    rows, and a group's offset in a partition is the number of its rows in the
    earlier partitions (a table of partitions x groups, small).  The spread rows
    are written once: both the numbering and the offsets read the same partitions.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    spread = (df.repartitionByRange(n, *[F.col(c) for c in by], *order)
              .withColumn("_part", F.spark_partition_id()))
    path = new_run_dir(spark, "ranked")
    spread.write.parquet(path)
    spread = spark.read.schema(spread.schema).parquet(path)
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *by).orderBy(*order)))
    sizes = spread.groupBy("_part", *by).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *by, F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    ranked = local.join(offsets, ["_part", *by], "inner")
    return ranked.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")) \
        .drop("_part", "_local", "_offset")


def running_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one under a total ``order``.

    The rows are range-partitioned on the order and written once; each partition sums its
    own rows, and the totals of the earlier partitions (a table as long as there are
    partitions) are added, so no task sees all rows.
    """
    spread = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    path = new_run_dir(df.sparkSession, "running")
    spread.write.parquet(path)
    spread = df.sparkSession.read.schema(spread.schema).parquet(path)
    up_to = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = spread.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = F.coalesce(F.sum("_sum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (spread.withColumn("_own", F.sum(value).over(up_to)).join(parts.select("_part", earlier.alias("_before")), "_part")
            .withColumn(name, F.col("_own") + F.col("_before")).drop("_part", "_own", "_before"))
