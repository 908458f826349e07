"""Customer, market and channel reports on the enriched sales fact."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions.numeric import percent_of
from grossnet.operators.ranking import top_n_per_group
from grossnet.plans.common import materialize, pnl_of, pnl_totals, sum0, tables


def market_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales, net sales, cost of goods and net profit per region, sub-zone,
    market and fiscal year."""
    t = tables(spark, root)
    totals = pnl_totals(pnl_of(t), ["customer_code", "fiscal_year"], ["gross_sales", "net_sales", "cost_of_goods", "net_profit"])
    rows = (totals.join(t["dim_customer"].select("customer_code", "market"), "customer_code", "left")
            .join(t["dim_market"], "market", "left")
            .where(F.col("market").isNotNull() & F.col("fiscal_year").isNotNull()))
    return rows.groupBy("region", "sub_zone", "market", "fiscal_year").agg(
        sum0("gross_sales"), sum0("net_sales"), sum0("cost_of_goods"), sum0("net_profit"))


def top_customers_by_net_sales(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n customers with the highest net sales per fiscal year and their share.

    Year totals come from a grouped aggregate joined back, so no window has to
    hold every customer of a year; the top-n window is cut per partition first.
    """
    rows = pnl_of(tables(spark, root)).where(
        F.col("customer_code").isNotNull() & F.col("fiscal_year").isNotNull())
    per_customer = rows.groupBy("fiscal_year", "customer_code").agg(sum0("net_sales"))
    year_totals = per_customer.groupBy("fiscal_year").agg(F.sum("net_sales").alias("_year"))
    top = top_n_per_group(per_customer, ["fiscal_year"],
                          [F.col("net_sales").desc(), F.col("customer_code").asc()], n)
    return (top.join(year_totals, "fiscal_year", "left")
            .select("fiscal_year", F.col("position").cast("int"), "customer_code",
                    "net_sales", percent_of("net_sales", "_year").alias("share_pct")))


def channel_platform_mix(spark: SparkSession, root: str) -> DataFrame:
    """Net sales and share of the fiscal year per platform and channel."""
    t = tables(spark, root)
    totals = pnl_totals(pnl_of(t).where(F.col("fiscal_year").isNotNull()), ["customer_code", "fiscal_year"], ["net_sales"])
    rows = totals.join(t["dim_customer"].select("customer_code", "platform", "channel"), "customer_code", "left")
    mix = rows.groupBy("fiscal_year", "platform", "channel").agg(sum0("net_sales"))
    year_total = F.sum("net_sales").over(Window.partitionBy("fiscal_year"))
    return mix.select("fiscal_year", "platform", "channel", "net_sales",
                      percent_of(F.col("net_sales"), year_total).alias("share_pct"))


# -- heavy hitters with a mergeable Misra-Gries summary ----------------------------

def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches of customer codes.

    Each batch is counted exactly (bounded by the batch size) and merged into a
    summary of at most ``capacity`` counters: when it overflows, the
    (capacity+1)-th largest count is subtracted from every counter and
    non-positive counters dropped.  Counts are underestimated by at most
    rows / (capacity + 1).  The partition's row count is emitted with a null code.
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            codes = pdf["customer_code"].dropna()
            rows += len(codes)
            summary = summary.add(codes.value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"customer_code": summary.index.astype("int64"),
                            "count": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"customer_code": [None], "count": [rows]})],
                        ignore_index=True).astype({"customer_code": "Int64"})
    return run


def approx_frequent_customers(spark: SparkSession, root: str,
                              share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all sales rows, from one pass
    with a bounded summary per partition.

    With capacity k >= 20 / share counters, the merged summary's error is at
    most N / (k + 1) <= share * N / 20, so every customer at or above the share
    is reported, none below half of it is, and each estimate is within 10 %.
    """
    capacity = int(math.ceil(20.0 / share))
    codes = tables(spark, root)["fact_sales_monthly"].select("customer_code")
    partial = codes.mapInPandas(_misra_gries(capacity), "customer_code long, count long")
    # at most capacity x partitions rows: materialized so the scan runs once
    merged = materialize(partial.groupBy("customer_code").agg(F.sum("count").alias("count")))
    total = merged.where(F.col("customer_code").isNull()).agg(
        F.sum("count").cast("double")).scalar()
    error = total / F.lit(float(capacity + 1))
    # the estimate is a lower bound; shift it by half the error bound
    estimate = F.col("count").cast("double") + error / 2
    return (merged.where(F.col("customer_code").isNotNull())
            .where(F.col("count") >= F.lit(share) * total - error)
            .select("customer_code", estimate.alias("rows_estimate")))
