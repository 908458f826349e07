"""Publishing tables so that readers never see a partly written one.

A published table is a folder with two parts:

    <table>/data/v=<version>/   Parquet files of one complete write
    <table>/commits/            one JSON record per finished write

A write goes to a new version folder; only after Spark has committed it is a
commit record appended.  Readers take the newest committed version, so a job
that dies mid-write leaves at most an unreferenced folder behind and the
previous version stays current.  Only Spark's own read and write APIs are used,
so the same code works on any file system the cluster mounts.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "version string, committed_at timestamp, schema string"


def new_version() -> str:
    """Sortable, unique version id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _data_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/data/v={version}"


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def publish(df: DataFrame, root: str, version: str | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return the version.

    ``partition_by`` lays the files out in folders per value (for example per
    fiscal year), so readers that filter on those columns skip the other folders.
    """
    spark = df.sparkSession
    version = version or new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_data_path(root, version))
    # the schema is kept with the commit so that columns laid out as folders
    # read back with their written types
    record = spark.range(1).select(F.lit(version).alias("version"),
                                   F.current_timestamp().alias("committed_at"),
                                   F.lit(df.schema.json()).alias("schema"))
    record.coalesce(1).write.mode("append").json(_commits_path(root))
    return version


def _newest_commit(spark: SparkSession, root: str):
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(_commits_path(root))
        return commits.orderBy(F.col("version").desc()).select("version", "schema").first()
    except Exception as err:  # no commits folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest committed version of the table at ``root`` (None if never published)."""
    row = _newest_commit(spark, root)
    return row["version"] if row else None


def read_version(spark: SparkSession, root: str, version: str,
                 schema: T.StructType | str | None = None) -> DataFrame:
    """One committed version of the table at ``root``, known by its id, read
    with its written schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType.fromJson(json.loads(schema))
                               if isinstance(schema, str) else schema)
    return reader.parquet(_data_path(root, version))


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    row = _newest_commit(spark, root)
    if row is None:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    return read_version(spark, root, row["version"], row["schema"])


def write_table_atomically(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` at ``root`` and return the table as read back."""
    publish(df, root)
    return read_published(df.sparkSession, root)


def publish_set(tables: dict[str, DataFrame], root: str) -> str:
    """Publish several tables under ``root`` as one: a single commit record makes all of
    them visible, so readers see either the whole earlier set or the whole new one."""
    version = new_version()
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(_data_path(f"{root.rstrip('/')}/{name}", version))
    spark = next(iter(tables.values())).sparkSession
    schemas = json.dumps({name: df.schema.json() for name, df in tables.items()})
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"),
                          F.lit(schemas).alias("schema")).coalesce(1).write.mode("append").json(_commits_path(root))
    return version


def read_set(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The tables of the newest set published under ``root``; None if there is none."""
    row = _newest_commit(spark, root)
    return row and {name: read_version(spark, f"{root.rstrip('/')}/{name}", row["version"], schema)
                    for name, schema in json.loads(row["schema"]).items()}
