"""Which products to stock, and which ones a customer might buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.operators.joins import never_broadcast, spread_left_join
from grossnet.operators.pnl import best_rows, price_lookup
from grossnet.operators.ranking import rank_in_groups, running_sum
from grossnet.plans.common import tables
from grossnet.plans.versions import current_versions
from grossnet.sources.tables import TableSet

MONTHS = 12


def recent_sales(t: TableSet, by: list[str]) -> DataFrame:
    """Units and gross sales per ``by`` and month over the last twelve months with sales,
    from the current version of each sale, at the product's highest price of the year."""
    fact = t["fact_sales_monthly"]
    latest = fact.agg(F.add_months(F.trunc(F.max("date"), "month"), 1 - MONTHS)).first()[0]
    versions = current_versions(fact.where(F.col("date") >= F.lit(latest)))
    units = versions.groupBy(*by, F.trunc("date", "month").alias("month")).agg(F.sum("sold_quantity").alias("units"))
    prices = best_rows(price_lookup(t["gross_price"]), ["product_code", "fiscal_year"], ["gross_price"])
    return spread_left_join(units.withColumn("fiscal_year", fiscal_year("month")), never_broadcast(prices), ["product_code", "fiscal_year"], by) \
        .withColumn("gross_sales", F.col("units") * F.col("gross_price")).select(*by, "month", "units", "gross_sales")


def product_supply_classes(spark: SparkSession, root: str) -> DataFrame:
    """Value class (A to C, by share of sales) and demand class (X to Z, by variation from
    month to month) of every product sold in the last twelve months."""
    units = F.coalesce("units", F.lit(0)).cast("double")
    products = recent_sales(tables(spark, root), ["product_code"]).groupBy("product_code").agg(
        F.coalesce(F.sum("gross_sales"), F.lit(0.0)).alias("gross_sales"), F.sum(units).alias("units"), F.sum(units * units).alias("squares"))
    # months without sales add nothing to either sum
    deviation = F.sqrt(F.greatest(MONTHS * F.col("squares") - F.col("units") * F.col("units"), F.lit(0.0)))
    ranked = running_sum(products.withColumn("weight", F.greatest("gross_sales", F.lit(0.0))),
                         [F.col("gross_sales").desc(), F.col("product_code").asc()], "weight", "up_to")
    total = products.where("gross_sales > 0").agg(F.sum("gross_sales")).scalar()
    before = (F.col("up_to") - F.col("weight")) / total * 100
    sold = F.col("gross_sales") > 0
    classed = ranked.select(
        "product_code", "gross_sales", F.when(sold, F.col("up_to") / total * 100).alias("cumulative_share_pct"),
        F.when(sold & (before < 80), "A").when(sold & (before < 95), "B").otherwise("C").alias("value_class"),
        F.when(F.col("units") > 0, F.round(deviation / F.col("units"), 4)).alias("variation"))
    return classed.withColumn("demand_class", F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z"))


def assortment_gaps(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For each customer, the ``n`` products that most other customers of its region buy and
    it does not, with the sales they typically bring.

    The products of a region are ranked once.  A customer's gaps are the first ranks missing
    among those it buys, found in an array no longer than its purchases and ``n``, so
    customers are never paired with all products.
    """
    t = tables(spark, root)
    bought = recent_sales(t, ["customer_code", "product_code"]).groupBy("customer_code", "product_code").agg(
        F.sum("units").alias("units"), F.sum("gross_sales").alias("gross_sales")).where("units > 0")
    markets = t["dim_customer"].groupBy("customer_code").agg(F.min("market").alias("market"))
    regions = markets.join(t["dim_market"].groupBy("market").agg(F.min("region").alias("region")), "market").where("region is not null")
    bought = bought.join(regions.select("customer_code", "region"), "customer_code")
    products = bought.groupBy("region", "product_code").agg(
        F.count("*").alias("peers"), F.round(F.percentile("gross_sales", 0.5), 2).alias("typical_gross_sales"))
    ranked = rank_in_groups(products, ["region"], [F.col("peers").desc(), F.col("typical_gross_sales").desc_nulls_last(),
                                                   F.col("product_code").asc()], "rank")
    own = spread_left_join(bought, never_broadcast(ranked.select("region", "product_code", "rank")), ["region", "product_code"], ["customer_code"])
    ranks = own.groupBy("customer_code", "region").agg(F.collect_list("rank").alias("ranks"))
    missing = F.slice(F.array_except(F.sequence(F.lit(1), F.size("ranks") + n), "ranks"), 1, n)
    gaps = ranks.select("customer_code", "region", F.posexplode(missing).alias("position", "rank"))
    return spread_left_join(gaps, never_broadcast(ranked), ["region", "rank"], ["customer_code"]).where("product_code is not null").select(
        "customer_code", (F.col("position") + 1).alias("position"), "product_code", "peers", "typical_gross_sales")
