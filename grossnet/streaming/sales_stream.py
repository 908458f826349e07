"""Streaming merges of arriving sales rows.

Sales rows arrive as files; each job reads them with Structured Streaming,
keeps per-key state in Spark's state store (checkpointed, so a restart resumes
from the last committed batch without losing or repeating rows) and appends
every micro-batch's output to a committed log:

    <log>/data/batch_id=<n>/attempt=<id>/   rows written by one attempt of batch n
    <log>/commits/                          (batch_id, attempt) of finished writes

An attempt counts only once its commit record exists, and readers take one
committed attempt per batch, so a batch replayed after a failure is never
counted twice and nothing is ever deleted.  An upsert table is the newest
change of every key; running totals are the sum of committed deltas.

The stateful aggregations use ``max`` over (ingested_at, sold_quantity) and
counts, which are order-independent, so results do not depend on batch
boundaries or on the order of rows within a batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from grossnet.functions.fiscal import arrived_within
from grossnet.operators.pnl import SALE_KEY, pnl_rows, sales_rows, with_gross_sales
from grossnet.plans.common import with_category
from grossnet.plans.versions import winner_struct
from grossnet.session import new_run_dir
from grossnet.sources.publish import new_version
from grossnet.sources.schemas import RAW_SCHEMAS
from grossnet.sources.tables import TableSet

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


BATCH_BYTES = 1024**3


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the sales rows arriving as Parquet files in the folder (or matching
    the path pattern) ``source``.

    Every batch has a fixed cost, so by default it takes files up to ``BATCH_BYTES``;
    a table of many small files would else need as many batches.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["fact_sales_monthly"])
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def table_source(root: str, name: str) -> str:
    """Stream source for the table ``name`` under ``root``.  A stream reads folders
    or patterns; as a pattern, the path covers a single file and a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless the session chose otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


class CommittedLog:
    """An append-only table of micro-batch outputs.

    ``<root>/data/batch_id=<n>/attempt=<id>/...`` holds the rows written by one
    attempt of batch n; ``<root>/commits`` records the attempts that finished.
    Readers see committed attempts only, one per batch (all attempts of a
    batch hold the same rows, since a replayed batch recomputes the same
    output), so a replay after a failure never doubles a batch.

    A batch without rows leaves no files; ``schema``, that of the rows, lets such
    batches and logs be read as empty.
    """

    COMMIT_SCHEMA = "batch_id long, attempt string"

    def __init__(self, root: str, partition_cols: tuple[str, ...] = (),
                 schema: StructType | None = None):
        self.schema = schema
        self.root = root.rstrip("/")
        self.partition_cols = list(partition_cols)

    @property
    def data(self) -> str:
        return f"{self.root}/data"

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write ``df`` as a new, not yet committed attempt of ``batch_id``."""
        attempt = new_version()
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("batch_id", "attempt", *self.partition_cols)
         .parquet(self.data))
        return attempt

    def _open(self, spark: SparkSession, path: str) -> DataFrame:
        reader = spark.read.option("basePath", self.data)
        if self.schema is None:
            return reader.parquet(path)
        full = StructType([*self.schema.fields, StructField("batch_id", LongType()),
                           StructField("attempt", StringType())])
        try:
            return reader.schema(full).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], full)

    def read_attempt(self, spark: SparkSession, batch_id: int, attempt: str) -> DataFrame:
        """The rows of one written attempt (committed or not)."""
        return self._open(spark, f"{self.data}/batch_id={batch_id}/attempt={attempt}") \
            .drop("batch_id", "attempt")

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        record = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                                       F.lit(attempt).alias("attempt"))
        record.coalesce(1).write.mode("append").json(f"{self.root}/commits")

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.commit(df.sparkSession, batch_id, self.write(df, batch_id))

    def read(self, spark: SparkSession, before: int | None = None,
             after: int | None = None) -> DataFrame | None:
        """Committed rows with their batch_id, optionally only of batches before
        ``before`` and after ``after``; None when nothing was ever committed."""
        try:
            commits = spark.read.schema(self.COMMIT_SCHEMA).json(f"{self.root}/commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        if after is not None:
            commits = commits.where(F.col("batch_id") > after)
        chosen = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        rows = self._open(spark, self.data)
        return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_or_empty(spark: SparkSession, log: CommittedLog) -> DataFrame:
    """All committed rows; none when no batch ever ran and the log knows its schema."""
    rows = log.read(spark)
    if rows is None and log.schema is not None:
        return spark.createDataFrame([], StructType([*log.schema.fields, StructField("batch_id", LongType())]))
    return rows


def newest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    """For every key, the rows of its newest batch."""
    newest = F.max("batch_id").over(Window.partitionBy(*key))
    return log.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")) \
        .drop("_newest", "batch_id")


def _run_update_stream(updates: DataFrame, checkpoint: str, write_batch) -> None:
    """Run ``updates`` (an update-mode aggregation) until the available input is
    consumed, handing every micro-batch to ``write_batch``."""
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _run_to_change_log(updates: DataFrame, sink: str, checkpoint: str, transform=None) -> StructType:
    """Append each micro-batch's changed rows (optionally transformed) to the
    change log at ``sink``; returns the schema of its rows."""
    log = CommittedLog(sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(transform(batch) if transform else batch, batch_id)

    _run_update_stream(updates, checkpoint, write_batch)
    none = updates.sparkSession.createDataFrame([], updates.schema)
    return (transform(none) if transform else none).schema


def _snapshots(sink: str) -> CommittedLog:
    return CommittedLog(f"{sink.rstrip('/')}/snapshots")


def read_change_log(spark: SparkSession, sink: str, key: list[str],
                    schema: StructType | None = None) -> DataFrame:
    """The current table: for every key, the rows of its newest change.

    Reading starts from the newest compacted snapshot, if any, and applies only
    the changes committed after it.  With the ``schema`` of its rows, a log
    without any row reads as an empty table.
    """
    snapshot = _snapshots(sink).read(spark)
    if snapshot is None:
        return newest_per_key(read_or_empty(spark, CommittedLog(sink, schema=schema)), key)
    last = snapshot.agg(F.max("batch_id")).first()[0]
    base = snapshot.where(F.col("batch_id") == last)
    later = CommittedLog(sink).read(spark, after=last)
    return newest_per_key(base.unionByName(later), key)


def compact_change_log(spark: SparkSession, sink: str, key: list[str]) -> None:
    """Write the current table as a committed snapshot, so later reads skip the
    changes it already contains.  Nothing is deleted; the snapshot is tagged
    with the newest batch it covers."""
    log = CommittedLog(sink).read(spark)
    if log is None:
        return
    last = log.agg(F.max("batch_id")).first()[0]
    _snapshots(sink).append(read_change_log(spark, sink, key), last)


# -- current versions ---------------------------------------------------------------

def current_version_updates(stream: DataFrame) -> DataFrame:
    keyed = stream.where(F.col("date").isNotNull() & F.col("product_code").isNotNull()
                         & F.col("customer_code").isNotNull())
    agg = keyed.groupBy(*SALE_KEY).agg(F.max(winner_struct()).alias("_w"),
                                       F.count("*").alias("versions"))
    return agg.select(*SALE_KEY, F.col("_w.sold_quantity").alias("sold_quantity"),
                      F.col("_w.ingested_at").alias("ingested_at"), "versions")


def run_current_versions(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         transform=None, max_files_per_trigger: int | None = None) -> StructType:
    _use_rocksdb(spark)
    updates = current_version_updates(read_sales_stream(spark, source, max_files_per_trigger))
    return _run_to_change_log(updates, sink, checkpoint, transform)


def incremental_pnl_upsert_job(spark: SparkSession, lookups_root: str, source: str,
                               sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving sales rows into a P&L table keyed by sale key.

    Every micro-batch re-prices the keys whose current version changed against
    the lookup tables and writes them to the change log; the P&L table is the
    newest priced rows of every key.
    """
    t = TableSet(spark, lookups_root)

    def price(batch: DataFrame) -> DataFrame:
        rows = batch.select(*SALE_KEY, "sold_quantity", "ingested_at")
        return pnl_rows(sales_rows(rows, extra=["ingested_at"]), t["gross_price"],
                        t["pre_invoice_deductions"], t["post_invoice_deductions"],
                        t["manufacturing_cost"], t["dim_customer"], t["freight_cost"])

    schema = run_current_versions(spark, source, sink, checkpoint, price, max_files_per_trigger)
    current = read_change_log(spark, sink, SALE_KEY, schema)
    return current.select("date", "fiscal_year", "product_code", "customer_code",
                          "sold_quantity", "ingested_at", "gross_sales", "net_invoice_sales",
                          "net_sales", "cost_of_goods", "gross_margin_pct", "net_profit")


def incremental_pnl_upsert(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Stream the sales fact into a P&L table keyed by month, product and customer."""
    run_root = run_root or new_run_dir(spark, "pnl-upsert")
    return incremental_pnl_upsert_job(spark, root, table_source(root, "fact_sales_monthly"),
                                      f"{run_root}/pnl", f"{run_root}/checkpoint")


def stream_category_revenue_job(spark: SparkSession, lookups_root: str, source: str,
                                sink: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Gross sales per fiscal year and category over the current sale versions,
    maintained incrementally.

    The stream keeps the current version of every sale key in its state.  Each
    micro-batch (the keys whose version changed) is written to a versions log
    partitioned by month; the versions they replace are looked up in the
    committed log, only in the months the batch touches; and the batch's signed
    contributions (+ new version, - replaced version) per fiscal year and
    category are appended to a deltas log.  The totals are the sums of the
    committed deltas, so no batch reprocesses the whole table.
    """
    _use_rocksdb(spark)
    t = TableSet(spark, lookups_root)

    def contributions(rows: DataFrame, sign: int) -> DataFrame:
        priced = with_category(with_gross_sales(sales_rows(rows), t["gross_price"]),
                               t["dim_product"])
        priced = priced.where(F.col("category").isNotNull() & F.col("fiscal_year").isNotNull())
        return priced.select("fiscal_year", "category",
                             (F.col("gross_sales") * F.lit(float(sign))).alias("gross_sales"),
                             F.lit(sign).cast("bigint").alias("sales"))

    def by_month(batch: DataFrame) -> DataFrame:
        return batch.select(*SALE_KEY, "sold_quantity", "ingested_at") \
            .withColumn("month", F.trunc("date", "month"))

    def summed(delta: DataFrame) -> DataFrame:
        return delta.groupBy("fiscal_year", "category").agg(
            F.sum("gross_sales").alias("gross_sales"), F.sum("sales").alias("sales"))

    updates = current_version_updates(read_sales_stream(spark, source, max_files_per_trigger))
    none = by_month(spark.createDataFrame([], updates.schema))
    versions = CommittedLog(f"{sink}/versions", ("month",), none.schema)
    deltas = CommittedLog(f"{sink}/deltas", schema=summed(contributions(none, 1)).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # the batch is written once and read back, so the stateful step runs once
        attempt = versions.write(by_month(batch), batch_id)
        current = versions.read_attempt(spark, batch_id, attempt)
        earlier = versions.read(spark, before=batch_id)
        delta = contributions(current, 1)
        if earlier is not None:
            months = current.select("month").distinct()
            replaced = newest_per_key(
                earlier.join(months, "month", "left_semi")
                .join(current.select(*SALE_KEY), SALE_KEY, "left_semi"), SALE_KEY)
            delta = delta.unionByName(contributions(replaced, -1))
        deltas.append(summed(delta), batch_id)
        versions.commit(spark, batch_id, attempt)

    _run_update_stream(updates, checkpoint, write_batch)
    totals = read_or_empty(spark, deltas).groupBy("fiscal_year", "category").agg(
        F.coalesce(F.sum("gross_sales"), F.lit(0.0)).alias("gross_sales"),
        F.sum("sales").alias("sales"))
    return totals.where(F.col("sales") > 0).select(
        F.col("fiscal_year").cast("smallint").alias("fiscal_year"), "category",
        "gross_sales", "sales")


def stream_category_revenue(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Continuously maintained gross sales per fiscal year and product category."""
    run_root = run_root or new_run_dir(spark, "category-stream")
    return stream_category_revenue_job(spark, root, table_source(root, "fact_sales_monthly"),
                                       f"{run_root}/totals", f"{run_root}/checkpoint")


# -- on-time quantities ---------------------------------------------------------------

def on_time_updates(stream: DataFrame, allowed_days: int) -> DataFrame:
    rows = stream.where(F.col("date").isNotNull())
    on_time = arrived_within("date", "ingested_at", allowed_days)
    return rows.groupBy("date").agg(
        F.count_if(on_time).alias("on_time_rows"),
        F.count_if(~on_time).alias("late_rows"),
        F.coalesce(F.sum(F.when(on_time, F.col("sold_quantity").cast("bigint"))),
                   F.lit(0).cast("bigint")).alias("on_time_quantity"))


def stream_on_time_quantities_job(spark: SparkSession, source: str, sink: str,
                                  checkpoint: str, allowed_days: int = 10,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Units per month counting only rows that arrived within ``allowed_days``
    after the month closed; later rows are counted as late and left out."""
    _use_rocksdb(spark)
    updates = on_time_updates(read_sales_stream(spark, source, max_files_per_trigger),
                              allowed_days)
    schema = _run_to_change_log(updates, sink, checkpoint)
    return read_change_log(spark, sink, ["date"], schema).select(
        "date", "on_time_rows", "late_rows", "on_time_quantity")


def stream_on_time_quantities(spark: SparkSession, root: str, allowed_days: int = 10,
                              run_root: str | None = None) -> DataFrame:
    """Stream the sales fact into per-month on-time unit totals."""
    run_root = run_root or new_run_dir(spark, "on-time-stream")
    return stream_on_time_quantities_job(spark, table_source(root, "fact_sales_monthly"),
                                         f"{run_root}/totals", f"{run_root}/checkpoint",
                                         allowed_days)
