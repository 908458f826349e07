"""Cleaning jobs: convert every table to its cleaned types, keep convertible
rows and quarantine the rest for correction at the source."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.operators.cleaning import FAILURES, quarantined_values, tag_failures
from grossnet.session import new_run_dir
from grossnet.sources.schemas import TABLE_NAMES
from grossnet.sources.tables import TableSet

QUARANTINE_TABLES = ["dim_customer", "fact_sales_monthly", "fact_forecast_monthly",
                     "gross_price", "manufacturing_cost", "freight_cost",
                     "pre_invoice_deductions", "post_invoice_deductions"]


def write_tagged(tagged: DataFrame, path: str) -> None:
    """Write tagged rows once, split by status, so kept and quarantined rows come
    from the same single pass over the input."""
    status = F.when(F.size(FAILURES) == 0, "kept").otherwise("quarantined")
    tagged.withColumn("status", status).write.mode("errorifexists") \
        .partitionBy("status").parquet(path)


def write_quarantine(written: DataFrame, table: str, path: str) -> None:
    """Write one row per failing value of the quarantined rows: table name,
    failing column, its raw text and the whole row for correction at the source."""
    rows = written.where(F.col("status") == "quarantined")
    source_cols = [c for c in rows.columns if c not in (FAILURES, "status")]
    (rows.select(F.lit(table).alias("table_name"), F.explode(FAILURES).alias("_f"),
                 F.to_json(F.struct(*source_cols)).alias("row"))
     .select("table_name", "_f.column_name", "_f.raw_value", "row")
     .write.mode("errorifexists").parquet(path))


def clean_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> dict:
    """Write cleaned and quarantined rows of each table under ``out_root``.

    ``<out_root>/<table>/status=kept`` holds the cleaned table,
    ``status=quarantined`` the rows that failed, and ``<out_root>/quarantine/<table>``
    one row per failing value.  Returns per table a reader of the written rows
    (read with the written schema, so an empty table reads back empty).
    """
    tagged = {name: tag_failures(df, name) for name, df in tables.items()}

    def clean_one(name: str) -> DataFrame:
        write_tagged(tagged[name], f"{out_root}/{name}")
        written = spark.read.schema(tagged[name].schema.add("status", "string")) \
            .parquet(f"{out_root}/{name}")
        write_quarantine(written, name, f"{out_root}/quarantine/{name}")
        return written

    # the tables are independent: clean them as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=min(8, len(tagged))) as pool:
        futures = {name: pool.submit(clean_one, name) for name in tagged}
        return {name: future.result() for name, future in futures.items()}


def clean_and_validate_tables(spark: SparkSession, root: str,
                              out_root: str | None = None) -> DataFrame:
    """Read all ten tables with their declared schemas, write the convertible
    rows with cleaned types and the rest to quarantine, and count both."""
    t = TableSet(spark, root)
    out_root = out_root or new_run_dir(spark, "clean")
    written_tables = clean_tables(spark, {n: t[n] for n in TABLE_NAMES}, out_root)
    frames = []
    for name, written in written_tables.items():
        rows_in = t[name].agg(F.count("*")).scalar()
        frames.append(written.agg(
            rows_in.alias("rows_in"),
            F.count_if(F.col("status") == "kept").alias("rows_kept"),
            F.count_if(F.col("status") == "quarantined").alias("rows_quarantined"))
            .select(F.lit(name).alias("table_name"), "rows_in", "rows_kept",
                    "rows_quarantined"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every value that cannot be converted to its cleaned type, with its table
    and column; a row failing in two columns gives two rows."""
    t = TableSet(spark, root)
    frames = [quarantined_values(tag_failures(t[n], n), n) for n in QUARANTINE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)
