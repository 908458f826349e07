"""A corrected P&L in which every sale counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.operators import pnl as P
from grossnet.operators.joins import never_broadcast
from grossnet.plans.common import materialize, tables, with_category
from grossnet.plans.versions import winner_struct
from grossnet.session import new_run_dir
from grossnet.sources.publish import write_table_atomically
from grossnet.sources.tables import TableSet

MEASURES = ["gross_sales", "net_sales", "net_profit"]
STEPS = ["reported", "once", "current"]


def distinct_sales(fact_sales: DataFrame) -> DataFrame:
    """Different sales rows with how often each was sent (``copies``) and whether it is the
    current version of its sale (``current``).  Rows without a full key are all current."""
    rows = fact_sales.groupBy(*P.SALE_KEY, "sold_quantity", "ingested_at").agg(F.count("*").alias("copies"))
    newest = F.max(winner_struct()).over(Window.partitionBy(*P.SALE_KEY))
    keyless = F.col("date").isNull() | F.col("product_code").isNull() | F.col("customer_code").isNull()
    return rows.withColumn("current", keyless | winner_struct().eqNullSafe(newest))


def single_lookups(t: TableSet) -> dict[str, tuple[DataFrame, list[str]]]:
    """The P&L lookups with one row per key: the highest rates, the first market."""
    lookups = P.rate_lookups(*[t[n] for n in ("gross_price", "pre_invoice_deductions", "post_invoice_deductions",
                                              "manufacturing_cost", "dim_customer", "freight_cost")])
    single = {name: (P.best_rows(rows, keys, [c for c in rows.columns if c not in keys]), keys) for name, (rows, keys) in lookups.items()}
    return single | {"customer": (lookups["customer"][0].groupBy("customer_code").agg(F.min("market").alias("market")), ["customer_code"])}


def pnl_corrections(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """How far re-sent rows, replaced revisions and repeated lookup keys distort the reported
    gross sales, net sales and net profit of each category and fiscal year.

    The corrected P&L, one row per remaining sales row, is written to ``output_path``.  The
    P&L with repeated lookups is derived once, over the different sales rows, and weighted
    for the first three figures.
    """
    t = tables(spark, root)
    sales = materialize(distinct_sales(t["fact_sales_monthly"]))
    weights = {"reported": F.col("copies"), "once": F.lit(1), "current": F.when(F.col("current"), 1)}
    rows = P.pnl_from_lookups(P.sales_rows(sales, ["copies", "current"]), P.rate_lookups(
        *[t[n] for n in ("gross_price", "pre_invoice_deductions", "post_invoice_deductions", "manufacturing_cost", "dim_customer", "freight_cost")]))
    totals = rows.groupBy("product_code", "fiscal_year").agg(
        *[F.sum(F.col(m) * weight).alias(f"{m}_{step}") for step, weight in weights.items() for m in MEASURES])
    # the reports join the unit cost once more, which repeats rows like any other lookup
    totals = totals.join(never_broadcast(P.unit_cost_lookup(t["manufacturing_cost"])), ["product_code", "fiscal_year"], "left")

    path = output_path or f"{new_run_dir(spark, 'corrected_pnl')}/sales_pnl"
    remaining = P.sales_rows(sales.where("current"))
    corrected = write_table_atomically(P.pnl_from_lookups(remaining, single_lookups(t)), path)
    kept = corrected.groupBy("product_code", "fiscal_year").agg(*[F.sum(m).alias(f"{m}_corrected") for m in MEASURES])
    first_category = t["dim_product"].groupBy("product_code").agg(F.min("category").alias("category"))

    def per_category(named: DataFrame, steps: list[str]) -> DataFrame:
        return named.where(F.col("category").isNotNull() & F.col("fiscal_year").isNotNull()).groupBy("category", "fiscal_year").agg(
            *[F.sum(f"{m}_{s}").alias(f"{m}_{s}") for s in steps for m in MEASURES])
    both = per_category(with_category(totals, t["dim_product"]), STEPS).join(
        per_category(kept.join(never_broadcast(first_category), "product_code"), ["corrected"]), ["category", "fiscal_year"], "left")

    def amount(value):
        return F.round(value, 2) + F.lit(0.0)
    steps = [*STEPS, "corrected"]
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.coalesce(f"{m}_{s}", F.lit(0.0)).alias(s) for s in steps]) for m in MEASURES])
    return both.select("category", "fiscal_year", F.explode(measures).alias("m")).select(
        "category", "fiscal_year", "m.measure", amount(F.col("m.reported")).alias("reported"),
        amount(F.col("m.reported") - F.col("m.once")).alias("resent_rows"), amount(F.col("m.once") - F.col("m.current")).alias("replaced_rows"),
        amount(F.col("m.current") - F.col("m.corrected")).alias("repeated_lookups"), amount(F.col("m.corrected")).alias("corrected"))
