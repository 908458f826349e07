"""The per-row P&L and its diagnostics: missed and repeated lookups, orphan
deductions and the gross-to-net walk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.codes import parse_int_code
from grossnet.operators import pnl as P
from grossnet.operators.joins import never_broadcast
from grossnet.plans.common import pnl_of, sum0, tables
from grossnet.sources.tables import TableSet

LOOKUPS = ["price", "pre_invoice", "post_invoice", "unit_cost", "customer", "freight"]


def sales_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales, net invoice sales, net sales, cost of goods, gross margin and
    net profit for every monthly sales row (repeats kept, lookups multiply)."""
    return pnl_of(tables(spark, root))


def sales_pnl_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Gross, net invoice and net sale per sales row in exact decimal arithmetic."""
    t = tables(spark, root)
    return P.sales_pnl_decimal(t["fact_sales_monthly"], t["gross_price"],
                               t["pre_invoice_deductions"], t["post_invoice_deductions"])


def gross_to_net_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year: gross sales, the two deduction steps, net sales, cost of
    goods and net profit."""
    rows = pnl_of(tables(spark, root)).where(F.col("fiscal_year").isNotNull())
    rows = rows.select(
        "fiscal_year", "gross_sales", "net_sales", "cost_of_goods", "net_profit",
        (F.col("gross_sales") - F.col("net_invoice_sales")).alias("pre_invoice_deduction"),
        (F.col("net_invoice_sales") - F.col("net_sales")).alias("post_invoice_deduction"))
    return rows.groupBy("fiscal_year").agg(
        sum0("gross_sales"), sum0("pre_invoice_deduction"), sum0("post_invoice_deduction"),
        sum0("net_sales"), sum0("cost_of_goods"), sum0("net_profit"))


def _lookup_keys(t: TableSet) -> dict[str, tuple[DataFrame, list[str]]]:
    """Each lookup's rows projected to its join keys as named on the sales side."""
    freight_via_customer = (P.customer_market_lookup(t["dim_customer"])
                            .join(P.freight_lookup(t["freight_cost"]), "market", "inner")
                            .select("customer_code", "fiscal_year"))
    return {
        "price": (P.price_lookup(t["gross_price"]), ["product_code", "fiscal_year"]),
        "pre_invoice": (P.pre_invoice_lookup(t["pre_invoice_deductions"]),
                        ["customer_code", "fiscal_year"]),
        "post_invoice": (P.post_invoice_lookup(t["post_invoice_deductions"]), P.SALE_KEY),
        "unit_cost": (P.unit_cost_lookup(t["manufacturing_cost"]),
                      ["product_code", "fiscal_year"]),
        "customer": (P.customer_market_lookup(t["dim_customer"]), ["customer_code"]),
        # one lookup row per freight row reachable through a matching customer row
        "freight": (freight_via_customer, ["customer_code", "fiscal_year"]),
    }


def _with_match_counts(t: TableSet) -> DataFrame:
    """Sales rows with m_<lookup> = number of matching rows of each lookup.

    Lookup rows are first counted per key, so each join adds one column per
    sales row and never multiplies the sales rows.
    """
    rows, lookups = P.sales_rows(t["fact_sales_monthly"]), _lookup_keys(t)
    # as in the P&L: the deductions are as long as the sales and are joined first, on the
    # whole sale key, while the rows are narrow; then lookups with equal keys share a shuffle
    for name in ["post_invoice", "pre_invoice", "freight", "price", "unit_cost", "customer"]:
        lookup, keys = lookups[name]
        counts = (lookup.where(reduce(lambda a, b: a & b,
                                      [F.col(k).isNotNull() for k in keys]))
                  .groupBy(*keys).agg(F.count("*").alias(f"m_{name}")))
        rows = rows.join(counts if name == "customer" else never_broadcast(counts), keys, "left")
    return rows.select("fiscal_year", *[F.coalesce(F.col(f"m_{n}"), F.lit(0)).alias(f"m_{n}")
                                        for n in LOOKUPS])


def missed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows per fiscal year for which each P&L lookup finds no match."""
    rows = _with_match_counts(tables(spark, root))
    per_year = rows.groupBy("fiscal_year").agg(
        *[F.count_if(F.col(f"m_{n}") == 0).alias(n) for n in LOOKUPS])
    stacked = per_year.unpivot("fiscal_year", LOOKUPS, "lookup", "missed_rows")
    return stacked.select("lookup", F.col("fiscal_year").cast("smallint"),
                          F.col("missed_rows").cast("bigint"))


def multiplied_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows that a lookup matches more than once and the extra P&L rows."""
    rows = _with_match_counts(tables(spark, root))
    aggs = []
    for n in LOOKUPS:
        m = F.col(f"m_{n}")
        aggs += [F.count_if(m >= 2).alias(f"{n}__rows"),
                 F.coalesce(F.sum(F.when(m >= 2, m - 1)), F.lit(0)).alias(f"{n}__extra")]
    totals = rows.agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__rows`, `{n}__extra`" for n in LOOKUPS)
    return totals.select(F.expr(
        f"stack({len(LOOKUPS)}, {pairs}) as (lookup, multiplied_rows, extra_rows)")).select(
        "lookup", F.col("multiplied_rows").cast("bigint"), F.col("extra_rows").cast("bigint"))


def orphan_deductions(spark: SparkSession, root: str) -> DataFrame:
    """Post-invoice deduction rows as stored that match no sales row."""
    t = tables(spark, root)
    post = t["post_invoice_deductions"]
    sale_keys = t["fact_sales_monthly"].select(*P.SALE_KEY)
    keyed = post.withColumn("_code", parse_int_code("customer_code", "bigint"))
    orphans = keyed.join(sale_keys,
                         (keyed["_code"] == sale_keys["customer_code"])
                         & (keyed["product_code"] == sale_keys["product_code"])
                         & (keyed["date"] == sale_keys["date"]), "left_anti")
    return orphans.select("customer_code", "product_code", "date", "discounts_pct",
                          "other_deductions_pct")
