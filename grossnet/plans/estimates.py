"""Restating stored amounts from current rates, and estimating profit where a rate is missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year, in_fiscal_year
from grossnet.operators import pnl as P
from grossnet.operators.joins import never_broadcast
from grossnet.plans.common import pnl_of, pnl_totals, sum0, tables, with_category
from grossnet.session import new_run_dir
from grossnet.sources.publish import current_version, read_published, write_table_atomically
from grossnet.sources.tables import TableSet


def restate_stored_sales(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write gross, net invoice and net amounts with every sales row, from the current rates.

    ``table`` is the published sales table that holds the amounts.  If it exists, its rows
    are restated: every amount stored by an earlier run is overwritten, also by null where
    a rate was removed.  Else it is made from the sales fact.  Readers see the old version
    until the new one is complete.
    """
    t = tables(spark, root)
    table = table or f"{new_run_dir(spark, 'stored_sales')}/fact_sales_monthly"
    stored = read_published(spark, table) if current_version(spark, table) else \
        t["fact_sales_monthly"].select(*P.SALE_KEY, "sold_quantity")
    restated = P.restate_amounts(stored, t["gross_price"], t["pre_invoice_deductions"], t["post_invoice_deductions"])
    return write_table_atomically(restated.select("date", "fiscal_year", "product_code", "customer_code",
                                                  "sold_quantity", *P.AMOUNTS), table)


def with_nearest_rates(rates: DataFrame, needed: DataFrame, keys: list[str], period: str, flag: str) -> DataFrame:
    """``rates`` plus rows for every ``needed`` (keys, period) without any: all rows of the
    same keys from the nearest earlier period that has some, else the nearest later one.
    ``flag`` tells the added rows.

    Only the missing periods are looked up, in the set of periods of their keys, which the
    calendar bounds; no range join is needed.  Rates and their periods are as many as
    products or customers, so they are joined by sorting.
    """
    known = never_broadcast(rates.dropna(subset=[*keys, period]))
    missing = needed.select(*keys, period).dropna().distinct().join(known, [*keys, period], "left_anti")
    periods = never_broadcast(known.groupBy(*keys).agg(F.collect_set(period).alias("_periods")))
    earlier = F.array_max(F.filter("_periods", lambda p: p < F.col("_for")))
    nearest = missing.withColumnRenamed(period, "_for").join(periods, keys) \
        .select(*keys, "_for", F.coalesce(earlier, F.array_min("_periods")).alias(period))
    taken = nearest.join(known, [*keys, period]).drop(period).withColumnRenamed("_for", period)
    return rates.withColumn(flag, F.lit(False)).unionByName(taken.withColumn(flag, F.lit(True)))


def estimated_pnl(t: TableSet, sales: DataFrame) -> tuple[DataFrame, Column]:
    """The P&L of dated ``sales`` rows, with rates of the nearest other period where one is
    missing, and the condition that tells the rows that took such a rate."""
    lookups = P.rate_lookups(*[t[n] for n in ("gross_price", "pre_invoice_deductions", "post_invoice_deductions",
                                              "manufacturing_cost", "dim_customer", "freight_cost")])
    markets = sales.select("customer_code", "fiscal_year").distinct().join(never_broadcast(lookups["customer"][0]), "customer_code")
    periods = {"post_invoice": (["customer_code", "product_code"], "date"), "price": (["product_code"], "fiscal_year"),
               "unit_cost": (["product_code"], "fiscal_year"), "pre_invoice": (["customer_code"], "fiscal_year"),
               "freight": (["market"], "fiscal_year")}
    for name, (keys, period) in periods.items():
        rates, on = lookups[name]
        lookups[name] = with_nearest_rates(rates, markets if name == "freight" else sales, keys, period, f"_{name}"), on
    taken = reduce(lambda a, b: a | b, [F.coalesce(f"_{name}", F.lit(False)) for name in periods])
    return P.pnl_from_lookups(sales, lookups, keep=[f"_{name}" for name in periods]), taken


def missing_rate_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Net profit per category and fiscal year: reported, and estimated for the sales rows
    that find no rate.

    Such a row takes the rates of the same product, customer or market from the nearest
    other period.  ``unresolved_rows`` have no net profit even so: a rate is null, or its
    product, customer or market has none at all.
    """
    t = tables(spark, root)
    rows, taken = estimated_pnl(t, P.sales_rows(t["fact_sales_monthly"]).where(F.col("date").isNotNull()))
    rows = rows.select("product_code", "fiscal_year", taken.alias("taken"), "net_profit",
                       F.when(F.col("net_profit").isNull(), 1).otherwise(0).alias("unresolved"),
                       F.when(taken & F.col("net_profit").isNotNull(), 1).otherwise(0).alias("estimated"))
    totals = pnl_totals(rows, ["product_code", "fiscal_year", "taken"], ["net_profit", "unresolved", "estimated"])
    found = with_category(totals, t["dim_product"]).where(F.col("category").isNotNull())

    def profit(of):
        return F.coalesce(F.sum(F.when(of, F.col("net_profit"))), F.lit(0.0))
    return found.groupBy("category", "fiscal_year").agg(
        profit(~F.col("taken")).alias("net_profit"), profit(F.col("taken")).alias("estimated_net_profit"),
        F.sum("estimated").alias("estimated_rows"), F.sum("unresolved").alias("unresolved_rows"))


def fiscal_year_outlook(spark: SparkSession, root: str) -> DataFrame:
    """P&L per category and month of the running fiscal year: months with sales as they
    were, the later ones from the forecast, valued with the rates known nearest to them.

    The running year is that of the latest sale.  Repeated forecast rows count once.
    """
    t = tables(spark, root)
    latest = t["fact_sales_monthly"].agg(F.trunc(F.max("date"), "month").alias("month"), fiscal_year(F.max("date")).alias("year")).first()
    this_year = in_fiscal_year("date", latest["year"]) if latest["year"] else F.lit(False)
    forecast = (t["fact_forecast_monthly"].where(this_year & (F.trunc("date", "month") > F.lit(latest["month"])))
                .select(*P.SALE_KEY, F.col("forecast_quantity").alias("sold_quantity")).distinct())
    measures = ["gross_sales", "net_sales", "cost_of_goods", "net_profit"]

    def per_product(rows: DataFrame, basis: str) -> DataFrame:
        rows = rows.select("product_code", F.trunc("date", "month").alias("month"), F.col("sold_quantity").alias("quantity"), *measures,
                           F.when(F.col("net_profit").isNull(), 1).otherwise(0).alias("unvalued_rows"))
        return pnl_totals(rows, ["product_code", "month"], ["quantity", *measures, "unvalued_rows"]).withColumn("basis", F.lit(basis))

    both = per_product(pnl_of(t).where(this_year), "actual").unionByName(
        per_product(estimated_pnl(t, P.sales_rows(forecast))[0], "forecast"))
    months = with_category(both, t["dim_product"]).where(F.col("category").isNotNull()).groupBy("category", "month", "basis").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"), *[sum0(m) for m in measures], F.sum("unvalued_rows").alias("unvalued_rows"))
    return months.withColumn("net_profit_to_date", F.sum("net_profit").over(Window.partitionBy("category").orderBy("month")))
