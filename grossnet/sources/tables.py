"""Reading the input tables with their declared schemas.

A table named ``t`` lives at ``<root>/t.parquet`` (a single file or a folder of
part files).  Reads are lazy: Spark prunes columns and pushes filters into the
Parquet scan, so selecting two columns of a fact reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grossnet.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class TableSet:
    """Lazily opened input tables under one root, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def names(self) -> list[str]:
        return list(RAW_SCHEMAS)
