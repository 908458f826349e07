"""What moved sales and profit: volume, price, assortment and unit cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.numeric import percent_of
from grossnet.operators.joins import never_broadcast
from grossnet.operators.pnl import sales_rows
from grossnet.operators.stats import pearson
from grossnet.plans.common import gross_rows_of, materialize, pnl_of, pnl_totals, sum0, tables


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Change of each category's monthly gross sales against a year earlier, split into
    volume, price, and products gained or lost.

    Every product and month is counted for its own month and for the one twelve months
    later, so one aggregation compares them without a self join.
    """
    t = tables(spark, root)
    rows = gross_rows_of(t).where(F.col("gross_sales").isNotNull() & F.col("date").isNotNull())
    months = materialize(rows.groupBy("product_code", F.trunc("date", "month").alias("month")).agg(
        F.sum("sold_quantity").cast("double").alias("units"), F.sum("gross_sales").alias("sales")))
    ends = months.agg(F.struct(F.add_months(F.min("month"), 12).alias("first"), F.max("month").alias("last"))).scalar()
    sides = F.array(F.struct(F.col("month"), F.lit("now").alias("side")),
                    F.struct(F.add_months("month", 12).alias("month"), F.lit("before").alias("side")))
    both = months.select("product_code", "units", "sales", F.explode(sides).alias("at")) \
        .select("product_code", "units", "sales", "at.*") \
        .where((F.col("month") >= ends["first"]) & (F.col("month") <= ends["last"]))

    def of(side: str, value: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0.0))
    products = both.groupBy("product_code", "month").agg(
        of("now", "units").alias("units"), of("now", "sales").alias("gross_sales"),
        of("before", "units").alias("units_before"), of("before", "sales").alias("previous_gross_sales"))
    units, before = F.col("units"), F.col("units_before")
    price, price_before = F.try_divide("gross_sales", "units"), F.try_divide("previous_gross_sales", "units_before")
    kept = (units > 0) & (before > 0)
    effects = products.select(
        "product_code", "month", "gross_sales", "previous_gross_sales",
        F.when(kept, (units - before) * price_before).alias("volume_effect"),
        F.when(kept, (price - price_before) * units).alias("price_effect"),
        F.when(~kept, F.col("gross_sales") - F.col("previous_gross_sales")).alias("assortment_effect"))
    named = effects.join(never_broadcast(t["dim_product"].select("product_code", "category")), "product_code", "left")
    return named.groupBy("category", "month").agg(*[sum0(m) for m in (
        "gross_sales", "previous_gross_sales", "volume_effect", "price_effect", "assortment_effect")])


def cost_change_response(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how sales and margin changed where a product's unit cost rose or fell
    from one complete fiscal year to the next, and the correlation of the changes."""
    t = tables(spark, root)
    complete = sales_rows(t["fact_sales_monthly"]).groupBy("fiscal_year").agg(
        F.count_distinct(F.month("date")).alias("months")).where("months = 12").select("fiscal_year")
    totals = pnl_totals(pnl_of(t).where(F.col("net_profit").isNotNull()), ["product_code", "fiscal_year"],
                        ["gross_sales", "net_sales", "net_profit"])
    costs = t["manufacturing_cost"].groupBy("product_code", F.col("cost_year").alias("fiscal_year")).agg(
        F.avg(F.col("manufacturing_cost").cast("double")).alias("cost"))
    years = materialize(totals.join(complete, "fiscal_year", "left_semi").join(never_broadcast(costs), ["product_code", "fiscal_year"])
                        .where("cost > 0 and gross_sales > 0 and net_sales > 0")
                        .select("product_code", "fiscal_year", "cost", "gross_sales",
                                percent_of("net_profit", "net_sales").alias("margin")))
    earlier = years.select("product_code", (F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("cost").alias("cost_before"),
                           F.col("gross_sales").alias("sales_before"), F.col("margin").alias("margin_before"))
    pairs = years.join(earlier, ["product_code", "fiscal_year"]).select(
        "product_code", percent_of(F.col("cost") - F.col("cost_before"), "cost_before").alias("cost_change"),
        percent_of(F.col("gross_sales") - F.col("sales_before"), "sales_before").alias("sales_change"),
        (F.col("margin") - F.col("margin_before")).alias("margin_change"))
    named = pairs.join(never_broadcast(t["dim_product"].select("product_code", "category")), "product_code")
    cost = F.col("cost_change")

    def mean(change: str, where):
        return F.avg(F.when(where, F.col(change)))
    return named.groupBy("category").agg(
        F.count("*").alias("pairs"), pearson(cost, F.col("sales_change")).alias("sales_correlation"),
        pearson(cost, F.col("margin_change")).alias("margin_correlation"),
        mean("sales_change", cost > 0).alias("sales_change_cost_up"), mean("sales_change", cost < 0).alias("sales_change_cost_down"),
        mean("margin_change", cost > 0).alias("margin_change_cost_up"), mean("margin_change", cost < 0).alias("margin_change_cost_down"))
