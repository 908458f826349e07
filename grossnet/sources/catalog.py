"""Discovering, copying and publishing named table sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.sources.publish import publish, read_published


def discover_tables(spark: SparkSession, root: str) -> DataFrame:
    """Names of the tables stored under ``root`` (``<name>.parquet`` files or
    folders), found by listing the files with Spark's binary-file source; file
    contents are not read."""
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path"))
    rel = F.regexp_extract("path", r"^.*?" + _escape(root.split("://")[-1]) +
                           r"/([^/]+)", 1)
    name = F.regexp_extract(rel, r"^(.+)\.parquet$", 1)      # other files are no tables
    return files.select(name.alias("table_name")).where(F.col("table_name") != "").distinct()


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def load_table_set(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table under ``root`` loaded under its own name."""
    names = sorted(r["table_name"] for r in discover_tables(spark, root).collect())
    return {n: spark.read.parquet(f"{root.rstrip('/')}/{n}.parquet") for n in names}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and its full row count."""
    frames = [df.agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def same_multiset(left: DataFrame, right: DataFrame) -> bool:
    """True when both frames hold the same rows with the same multiplicities.

    No row is shuffled: each side is summed up by its row count and the exact sums of
    two 64-bit hashes over all columns, which do not depend on the order and count every
    repeat.  Different rows agree in all of them with a chance of about one in 2^128.
    """
    def summary(df: DataFrame):
        columns = [F.col(f"`{c}`") for c in left.columns]
        # a hash passes over nulls, so the flags tell in which column they are
        nulls = [c.isNull() for c in columns]
        hashes = [F.xxhash64(F.lit(seed), *columns, *nulls).cast("decimal(28,0)") for seed in (1, 2)]
        return df.agg(F.count("*"), *[F.sum(h) for h in hashes]).first()

    return tuple(summary(left)) == tuple(summary(right))


def publish_table_set(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Publish each table under ``root/<name>``; returns the versions written."""
    return {n: publish(df, f"{root.rstrip('/')}/{n}") for n, df in tables.items()}


def restore_table_set(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_published(spark, f"{root.rstrip('/')}/{n}") for n in names}


def schema_signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
