"""Arrival history of the sales fact: current versions and late rows.

A sale key (date, product_code, customer_code) can arrive several times: a
revision carries a newer ingested_at, a re-sent copy repeats a row exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import arrived_within, month_close, whole_days_between
from grossnet.functions.numeric import percent_of
from grossnet.operators.joins import never_broadcast
from grossnet.operators.pnl import SALE_KEY, price_lookup, sales_rows
from grossnet.plans.common import tables, with_category


def winner_struct() -> Column:
    """Ordering of versions: newest ingested_at first, then the larger quantity
    (a null quantity ranks lowest, as nulls sort first in a struct's max)."""
    return F.struct(F.col("ingested_at").alias("ingested_at"),
                    F.col("sold_quantity").alias("sold_quantity"))


def current_versions(fact_sales: DataFrame) -> DataFrame:
    """One row per sale key: the winning version and how many rows the key had.

    A plain aggregation: partial aggregation on the map side keeps a hot key
    from moving all its rows through one task.
    """
    keyed = fact_sales.where(F.col("date").isNotNull() & F.col("product_code").isNotNull()
                             & F.col("customer_code").isNotNull())
    agg = keyed.groupBy(*SALE_KEY).agg(F.max(winner_struct()).alias("_w"),
                                       F.count("*").alias("versions"))
    return agg.select(*SALE_KEY, F.col("_w.sold_quantity").alias("sold_quantity"),
                      F.col("_w.ingested_at").alias("ingested_at"), "versions")


def latest_sales_versions(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact reduced to one current row per sale key."""
    return current_versions(tables(spark, root)["fact_sales_monthly"])


def late_arrivals(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Sales rows ingested more than ``days`` days after their month closed."""
    fact = tables(spark, root)["fact_sales_monthly"].where(F.col("date").isNotNull())
    late = whole_days_between(month_close("date"), "ingested_at")
    micros_after = F.unix_micros("ingested_at") - F.unix_micros(month_close("date"))
    return (fact.where(micros_after > F.lit(days * 86_400_000_000))
            .select("date", "product_code", "customer_code", "sold_quantity",
                    "ingested_at", late.alias("days_late")))


def late_arrival_impact(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Gross sales per fiscal year and category as first reported versus final.

    "Reported" takes, for every sale key, its newest version among the rows that
    arrived within ``days`` days after the month closed - what a report
    published then could see; "final" takes the newest version overall.  Both
    are priced with the gross price and grouped by the product's category.
    late_versions counts the keys whose final version arrived after the cutoff,
    once per category however many price or product rows match.
    """
    t = tables(spark, root)
    # one pass keeps both versions of a key: the newest, and the newest in time
    in_time = arrived_within("date", "ingested_at", days)
    versions = (t["fact_sales_monthly"].dropna(subset=SALE_KEY).groupBy(*SALE_KEY)
                .agg(F.max(winner_struct()).alias("final"), F.max(F.when(in_time, winner_struct())).alias("reported")))
    late = ~arrived_within("date", F.col("final.ingested_at"), days)
    units = sales_rows(versions.withColumn("sold_quantity", F.lit(None)), ["final", "reported"]) \
        .groupBy("product_code", "fiscal_year").agg(
            F.sum("final.sold_quantity").alias("final"), F.sum("reported.sold_quantity").alias("reported"),
            F.count_if(late).alias("late_versions"))
    # a key counts once per category, however many price or product rows match
    categories = t["dim_product"].select("product_code", "category").distinct()
    counted = units.join(never_broadcast(categories), "product_code", "left").groupBy("fiscal_year", "category") \
        .agg(F.sum("late_versions").alias("late_versions"))
    prices = never_broadcast(price_lookup(t["gross_price"]))
    priced = with_category(units.join(prices, ["product_code", "fiscal_year"], "left"), t["dim_product"])
    sums = priced.where(F.col("category").isNotNull() & F.col("fiscal_year").isNotNull()).groupBy("fiscal_year", "category").agg(
        *[F.sum(F.col(v) * F.col("gross_price")).alias(f"{v}_gross_sales") for v in ("final", "reported")])
    both = sums.join(counted, ["fiscal_year", "category"], "left")
    reported_gross = F.coalesce(F.col("reported_gross_sales"), F.lit(0.0))
    final_gross = F.coalesce(F.col("final_gross_sales"), F.lit(0.0))
    return both.select(
        "fiscal_year", "category", reported_gross.alias("reported_gross_sales"),
        final_gross.alias("final_gross_sales"), (final_gross - reported_gross).alias("change"),
        percent_of(final_gross - reported_gross, reported_gross).alias("change_pct"),
        F.coalesce(F.col("late_versions"), F.lit(0)).cast("bigint").alias("late_versions"))
