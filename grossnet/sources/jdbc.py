"""Importing every table of a relational database over JDBC.

Table names come from the database's own catalog and column names and types
from its result metadata.  A table with an integral column is read in
parallel ranges of that column (rows outside the bounds and rows with a null
value are read by the first and last ranges, so nothing is lost); a table
without one is read by a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Catalog query listing base tables of the connection's current schema
# (information_schema is shared by MySQL, PostgreSQL, SQL Server and others).
INFORMATION_SCHEMA_TABLES = (
    "(SELECT table_name AS table_name FROM information_schema.tables "
    "WHERE table_type = 'BASE TABLE' AND table_schema = {schema}) AS catalog_tables")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def list_database_tables(spark: SparkSession, url: str, properties: dict,
                         schema_sql: str = "DATABASE()",
                         catalog_query: str | None = None) -> list[str]:
    """Names of the base tables in the database, from its own catalog."""
    query = catalog_query or INFORMATION_SCHEMA_TABLES.format(schema=schema_sql)
    tables = spark.read.jdbc(url, query, properties=properties)
    return sorted(r[0] for r in tables.collect())


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict,
                        num_partitions: int = 16) -> DataFrame:
    """One table read whole, split into ranges of its first integral column."""
    probe = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) AS probe",
                            properties=properties)
    integral = [f.name for f in probe.schema.fields if isinstance(f.dataType, _INTEGRAL)]
    if not integral:
        return spark.read.jdbc(url, table, properties=properties)
    column = integral[0]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) AS bounds",
        properties=properties).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=max(1, min(num_partitions, hi - lo + 1)),
                           properties=properties)


def import_from_database(spark: SparkSession, url: str, properties: dict,
                         num_partitions: int = 16, **catalog) -> dict[str, DataFrame]:
    """Every table of the database, read whole, under its own name."""
    return {name: read_database_table(spark, url, name, properties, num_partitions)
            for name in list_database_tables(spark, url, properties, **catalog)}


def imported_table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per imported table: table_name, rows read and columns read."""
    frames = [df.agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)
