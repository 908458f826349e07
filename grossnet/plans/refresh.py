"""Preparation jobs: copy the rate tables with declared types, narrow the facts
and add the fiscal year, split deductions by calendar year, publish and
restore table sets, and the resumable end-to-end refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.functions.codes import parse_int_code
from grossnet.functions.fiscal import fiscal_year
from grossnet.operators.cleaning import kept_rows, tag_failures
from grossnet.operators.pnl import sales_pnl as pnl_operator
from grossnet.session import new_run_dir, shared_work_dir
from grossnet.sources import catalog
from grossnet.sources.publish import new_version, publish, read_published, read_version
from grossnet.sources.schemas import DESCRIPTIVE_COLUMNS, RATE_TABLES, RAW_SCHEMAS, TABLE_NAMES
from grossnet.sources.tables import TableSet


# -- copy with declared types --------------------------------------------------

def _ddl(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name].fields)


def copy_table(spark: SparkSession, df: DataFrame, namespace: str, name: str,
               location: str) -> DataFrame:
    """Drop and recreate ``namespace.name`` with the declared types, then insert
    ``df`` by position with those types; returns the copy as a table.

    Each copy gets a fresh folder below ``location``: recreating the table
    points it at the new copy and leaves earlier files untouched.
    """
    qualified = f"`{namespace}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({_ddl(name)}) USING parquet "
              f"LOCATION '{location}/v={new_version()}'")
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[name].fields])
    typed.write.insertInto(qualified)
    return spark.table(qualified)


def consolidate_rate_tables(spark: SparkSession, root: str, namespace: str = "consolidated",
                            location: str | None = None) -> DataFrame:
    """Copy the five rate tables whole into ``namespace`` with their declared
    types and reconcile the row counts of each source and its copy."""
    t = TableSet(spark, root)
    location = (location or f"{shared_work_dir(spark)}/{namespace}").rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    frames = []
    for name in RATE_TABLES:
        copy = copy_table(spark, t[name], namespace, name, f"{location}/{name}")
        copied = copy.agg(F.count("*")).scalar()
        frames.append(t[name].agg(F.count("*").alias("source_rows")).select(
            F.lit(name).alias("table_name"), "source_rows", copied.alias("copied_rows")))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.withColumn("matches", F.col("source_rows") == F.col("copied_rows"))


# -- narrowing and the fiscal year ------------------------------------------------

def narrow_fact(fact: DataFrame) -> DataFrame:
    """Drop the seven descriptive columns and add fiscal_year."""
    return fact.drop(*DESCRIPTIVE_COLUMNS).withColumn("fiscal_year", fiscal_year("date"))


def narrow_facts_with_fiscal_year(spark: SparkSession, root: str,
                                  out_root: str | None = None) -> DataFrame:
    """Write both facts without their descriptive columns and with fiscal_year,
    and post-invoice deductions with fiscal_year; returns the narrowed sales
    fact as written."""
    t = TableSet(spark, root)
    out_root = out_root or new_run_dir(spark, "narrow")
    publish(narrow_fact(t["fact_forecast_monthly"]), f"{out_root}/fact_forecast_monthly")
    publish(t["post_invoice_deductions"].withColumn("fiscal_year", fiscal_year("date")),
            f"{out_root}/post_invoice_deductions")
    publish(narrow_fact(t["fact_sales_monthly"]), f"{out_root}/fact_sales_monthly")
    return read_published(spark, f"{out_root}/fact_sales_monthly")


# -- split by calendar year ---------------------------------------------------------

HALVES = ("18_20", "21_22")


def split_halves(post: DataFrame, cutoff: int = 2020) -> dict[str, DataFrame]:
    """The two calendar-year halves of post-invoice deductions (cleaned types)."""
    code = (F.col("customer_code").cast("int") if dict(post.dtypes)["customer_code"] != "string"
            else parse_int_code("customer_code", "int"))
    rows = post.where(F.col("date").isNotNull()).select(
        "date", fiscal_year("date").alias("fiscal_year"), code.alias("customer_code"),
        "product_code", F.col("discounts_pct").cast("double").alias("discounts_pct"),
        F.col("other_deductions_pct").cast("double").alias("other_deductions_pct"))
    early = F.year("date") <= cutoff
    return {HALVES[0]: rows.where(early), HALVES[1]: rows.where(~early)}


def split_deductions_by_year(spark: SparkSession, root: str, cutoff: int = 2020,
                             out_root: str | None = None) -> DataFrame:
    """Write post-invoice deductions as two tables split on the calendar year of
    date; returns both halves, labelled, as read back."""
    t = TableSet(spark, root)
    out_root = out_root or new_run_dir(spark, "split")
    frames = []
    for half, rows in split_halves(t["post_invoice_deductions"], cutoff).items():
        path = f"{out_root}/post_invoice_deductions_{half}"
        publish(rows, path)
        frames.append(read_published(spark, path).select(F.lit(half).alias("half"), "*"))
    return frames[0].unionByName(frames[1])


# -- publishing a table set -----------------------------------------------------------

def publish_tables(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Write the ten tables under one root and read them back by name, checking
    that schemas and rows (as multisets) survive the round trip."""
    t = TableSet(spark, root)
    target_root = target_root or f"{shared_work_dir(spark)}/published"
    written = {n: t[n] for n in TABLE_NAMES}
    catalog.publish_table_set(written, target_root)
    restored = catalog.restore_table_set(spark, target_root, TABLE_NAMES)
    frames = []
    for name in TABLE_NAMES:
        w, r = written[name], restored[name]
        same_schema = catalog.schema_signature(w.schema) == catalog.schema_signature(r.schema)
        same_rows = same_schema and catalog.same_multiset(w, r)
        frames.append(w.agg(F.count("*").alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written",
            r.agg(F.count("*")).scalar().alias("rows_read"),
            F.lit(same_schema).alias("same_schema"), F.lit(same_rows).alias("same_rows")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_table_set(spark: SparkSession, root: str) -> DataFrame:
    """Discover every table under ``root`` and count its rows."""
    return catalog.table_row_counts(catalog.load_table_set(spark, root))


# -- end-to-end refresh ---------------------------------------------------------------

STAGES = ["copy", "narrow", "clean", "pnl", "split", "publish"]
PUBLISHED = ["dim_customer", "dim_market", "dim_product", "gross_price",
             "manufacturing_cost", "freight_cost", "pre_invoice_deductions",
             "fact_forecast_monthly", "fact_sales_monthly",
             "post_invoice_deductions_18_20", "post_invoice_deductions_21_22"]


FACTS_BY_YEAR = ["fact_sales_monthly", "fact_forecast_monthly", "post_invoice_deductions_18_20",
                 "post_invoice_deductions_21_22"]


class Refresh:
    """Stage runner with progress kept next to the outputs.

    Every stage publishes its tables (versioned, committed last) and then
    appends a progress record.  A restarted run skips the recorded stages and
    reads their published outputs, so it ends with the same tables as an
    uninterrupted run; a run over a finished root does nothing.
    """

    def __init__(self, spark: SparkSession, source_root: str, run_root: str,
                 cutoff: int = 2020):
        self.spark, self.source, self.run, self.cutoff = spark, source_root, run_root, cutoff
        self.src = TableSet(spark, source_root)
        # versions (and schemas) published by this run, so later stages need
        # not look them up
        self._published: dict[str, tuple[str, T.StructType]] = {}

    def _progress_path(self) -> str:
        return f"{self.run}/progress"

    def done_stages(self) -> set[str]:
        try:
            rows = (self.spark.read.schema("stage string").json(self._progress_path())
                    .select("stage").distinct().collect())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return set()
            raise
        return {r["stage"] for r in rows}

    def _mark(self, stage: str) -> None:
        self.spark.range(1).select(F.lit(stage).alias("stage")).coalesce(1) \
            .write.mode("append").json(self._progress_path())

    def out(self, stage: str, name: str) -> str:
        return f"{self.run}/stages/{stage}/{name}"

    def read(self, stage: str, name: str) -> DataFrame:
        return self._read_path(self.out(stage, name))

    def _read_path(self, path: str) -> DataFrame:
        """A table written by this run (by its known version) or by an earlier,
        stopped run (by its newest committed version)."""
        known = self._published.get(path)
        if known is not None:
            return read_version(self.spark, path, *known)
        return read_published(self.spark, path)

    def publish_all(self, outputs: dict[str, DataFrame],
                    partitions: dict[str, list[str]] | None = None) -> None:
        """Publish a stage's independent tables as concurrent Spark jobs,
        optionally laid out in folders per value of some columns."""
        partitions = partitions or {}
        with ThreadPoolExecutor(max_workers=min(8, len(outputs))) as pool:
            futures = {path: pool.submit(publish, df, path, None, partitions.get(path))
                       for path, df in outputs.items()}
            for path, future in futures.items():
                self._published[path] = (future.result(), outputs[path].schema)

    # stages ----------------------------------------------------------------
    def stage_copy(self) -> None:
        self.publish_all({
            self.out("copy", name): self.src[name].select(
                *[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[name].fields])
            for name in RATE_TABLES})

    def stage_narrow(self) -> None:
        post = self.read("copy", "post_invoice_deductions")
        self.publish_all({
            self.out("narrow", "fact_sales_monthly"): narrow_fact(self.src["fact_sales_monthly"]),
            self.out("narrow", "fact_forecast_monthly"):
                narrow_fact(self.src["fact_forecast_monthly"]),
            self.out("narrow", "post_invoice_deductions"):
                post.withColumn("fiscal_year", fiscal_year("date"))})

    def _stage_inputs(self) -> dict[str, DataFrame]:
        inputs = {n: self.src[n] for n in ["dim_customer", "dim_market", "dim_product"]}
        for n in RATE_TABLES:
            inputs[n] = self.read("copy", n)
        for n in ["fact_sales_monthly", "fact_forecast_monthly", "post_invoice_deductions"]:
            inputs[n] = self.read("narrow", n)
        return inputs

    def stage_clean(self) -> None:
        self.publish_all({self.out("clean", f"{name}_tagged"): tag_failures(df, name)
                          for name, df in self._stage_inputs().items()})

    def kept(self, name: str) -> DataFrame:
        return kept_rows(self.read("clean", f"{name}_tagged"))

    def stage_pnl(self) -> None:
        k = self.kept
        pnl = pnl_operator(k("fact_sales_monthly"), k("gross_price"),
                           k("pre_invoice_deductions"), k("post_invoice_deductions"),
                           k("manufacturing_cost"), k("dim_customer"), k("freight_cost"))
        publish(pnl, self.out("pnl", "fact_sales_monthly"))

    def stage_split(self) -> None:
        halves = split_halves(self.kept("post_invoice_deductions"), self.cutoff)
        self.publish_all({self.out("split", f"post_invoice_deductions_{half}"): rows
                          for half, rows in halves.items()})

    def stage_publish(self) -> None:
        outputs = {}
        for name in PUBLISHED:
            if name == "fact_sales_monthly":
                df = self.read("pnl", name)
            elif name.startswith("post_invoice_deductions_"):
                df = self.read("split", name)
            else:
                df = self.kept(name)
            outputs[f"{self.run}/published/{name}"] = df
        # the facts are read by fiscal year; folders per year let readers skip the rest
        by_year = {f"{self.run}/published/{n}": ["fiscal_year"] for n in FACTS_BY_YEAR}
        self.publish_all(outputs, by_year)

    def run_all(self) -> DataFrame:
        done = self.done_stages()
        for stage in STAGES:
            if stage not in done:
                getattr(self, f"stage_{stage}")()
                self._mark(stage)
        tables = {n: self._read_path(f"{self.run}/published/{n}") for n in PUBLISHED}
        return catalog.table_row_counts(tables)


def end_to_end_refresh(spark: SparkSession, root: str, run_root: str | None = None,
                       cutoff: int = 2020) -> DataFrame:
    """Run copy, narrowing, cleaning, P&L and split in order and publish the
    eleven cleaned tables; resumes from the first unfinished stage."""
    run_root = run_root or new_run_dir(spark, "refresh")
    return Refresh(spark, root, run_root, cutoff).run_all()
