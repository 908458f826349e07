"""Reports that split the P&L further: by hierarchy level, cost part and publication date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions.numeric import percent_of, zero_if_invalid
from grossnet.operators.joins import never_broadcast
from grossnet.plans.categories import PNL_TOTALS, category_sums, scorecard_of
from grossnet.plans.common import materialize, pnl_of, pnl_totals, sum0, tables, with_category
from grossnet.session import new_run_dir
from grossnet.sources.publish import write_table_atomically

MARKET_LEVELS = ["region", "sub_zone", "market"]
PRODUCT_LEVELS = ["division", "segment", "category"]
MEASURES = ["gross_sales", "net_sales", "cost_of_goods", "net_profit"]


def pnl_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """P&L and active customers per fiscal year at every pair of market and product levels.

    The P&L rows are first summed per product, customer and year, then per customer and the
    finest levels.  Only those rows are repeated for the 16 level pairs, and each holds one
    customer, so customers are counted exactly.
    """
    t = tables(spark, root)
    totals = pnl_totals(pnl_of(t).where(F.col("fiscal_year").isNotNull()), ["fiscal_year", "product_code", "customer_code"], MEASURES)
    named = (totals.join(never_broadcast(t["dim_product"].select("product_code", *PRODUCT_LEVELS)), "product_code", "left")
             .join(t["dim_customer"].select("customer_code", "market"), "customer_code", "left")
             .join(t["dim_market"].select("market", "sub_zone", "region"), "market", "left"))
    finest = named.groupBy("fiscal_year", *MARKET_LEVELS, *PRODUCT_LEVELS, "customer_code").agg(*[F.sum(m).alias(m) for m in MEASURES])

    def level(columns: list[str], depth: int) -> list:
        return [F.lit(columns[depth - 1] if depth else "all"),
                *[F.col(c) if i < depth else F.lit(None).cast("string") for i, c in enumerate(columns)]]

    names = ["market_level", *MARKET_LEVELS, "product_level", *PRODUCT_LEVELS]
    pairs = F.array(*[F.struct(*[c.alias(n) for c, n in zip(level(MARKET_LEVELS, m) + level(PRODUCT_LEVELS, p), names)])
                      for m in range(4) for p in range(4)])
    keys = ["fiscal_year", "market_level", "product_level", *MARKET_LEVELS, *PRODUCT_LEVELS]
    per_customer = finest.select("fiscal_year", "customer_code", *MEASURES, F.explode(pairs).alias("at")) \
        .select("fiscal_year", "customer_code", *MEASURES, "at.*") \
        .groupBy(*keys, "customer_code").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return per_customer.groupBy(*keys).agg(*[sum0(m) for m in MEASURES], F.count("customer_code").alias("customers"))


def cost_of_goods_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Cost of goods per category and fiscal year, split into manufacturing, freight and
    other cost.  Unlike in the category margins, the manufacturing cost counts every unit
    sold.  ``incomplete_rows`` lack a part and so have no cost of goods."""
    t = tables(spark, root)
    gross = F.col("gross_sales")
    rows = pnl_of(t, keep=["manufacturing_cost", "freight_pct", "other_cost_pct"]).where(F.col("fiscal_year").isNotNull()).select(
        "product_code", "fiscal_year", "gross_sales", "cost_of_goods",
        (F.col("sold_quantity") * F.col("manufacturing_cost")).alias("manufacturing_cost"),
        (gross * F.col("freight_pct")).alias("freight_cost"), (gross * F.col("other_cost_pct")).alias("other_cost"),
        F.when(F.col("cost_of_goods").isNull(), 1).otherwise(0).alias("incomplete_rows"))
    parts = ["gross_sales", "manufacturing_cost", "freight_cost", "other_cost", "cost_of_goods"]
    totals = with_category(pnl_totals(rows, ["product_code", "fiscal_year"], [*parts, "incomplete_rows"]), t["dim_product"])
    sums = totals.where(F.col("category").isNotNull()).groupBy("category", "fiscal_year").agg(
        *[sum0(p) for p in parts], F.sum("incomplete_rows").alias("incomplete_rows"))
    return sums.withColumn("manufacturing_gross_margin_pct", zero_if_invalid(
        percent_of(F.col("gross_sales") - F.col("manufacturing_cost"), "gross_sales")))


def first_version_month(date, ingested_at, days: int):
    """First day of the month whose report, published ``days`` days after the month's close,
    is the first to cover a row: the month is not before the row's and had not appeared
    before the row arrived."""
    last_open = F.timestamp_micros(F.unix_micros(ingested_at) - F.lit(days * 86_400_000_000 + 1))
    return F.greatest(F.trunc(date, "month"), F.trunc(F.to_utc_timestamp(last_open, F.current_timezone()), "month"))


def category_scorecard_history(spark: SparkSession, root: str, days: int = 30, output_path: str | None = None) -> DataFrame:
    """Every published version of the category scorecard, and what late rows added to each.

    Each sales row belongs to the first version that covers it.  The P&L is summed once per
    category, fiscal year and first version; running sums over the versions give the rest.
    """
    t = tables(spark, root)
    version = first_version_month(F.col("date"), F.col("ingested_at"), days)
    rows = pnl_of(t, extra=["ingested_at"]).where(F.col("date").isNotNull()).withColumns(
        {"version_month": version, "late": F.col("date") < version})
    by = ["product_code", "fiscal_year", "version_month", "late"]
    totals = materialize(pnl_totals(rows, by, PNL_TOTALS[1:]))
    added = category_sums(t, totals, ("version_month", "late"))
    late = F.col("late")
    added = added.groupBy("category", "fiscal_year", "version_month").agg(
        *[F.sum(m).alias(m) for m in PNL_TOTALS],
        *[F.coalesce(F.sum(F.when(late, F.col(m))), F.lit(0.0)).alias(f"late_{m}") for m in ("gross_sales", "net_profit")])
    # a version also shows the categories to which it added nothing
    months = totals.agg(F.sort_array(F.collect_set("version_month"))).scalar()
    shown = added.groupBy("category", "fiscal_year").agg(F.min("version_month").alias("first")) \
        .select("category", "fiscal_year", "first", F.explode(months).alias("version_month")).where("version_month >= first")
    so_far = Window.partitionBy("category", "fiscal_year").orderBy("version_month")
    units = shown.join(added, ["category", "fiscal_year", "version_month"], "left").select(
        "category", "fiscal_year", "version_month", *[F.sum(m).over(so_far).alias(m) for m in PNL_TOTALS],
        *[F.coalesce(m, F.lit(0.0)).alias(m) for m in ("late_gross_sales", "late_net_profit")])
    units = materialize(units)
    history = scorecard_of(units, ("version_month",)).join(
        units.select("version_month", "category", "fiscal_year", "late_gross_sales", "late_net_profit"),
        ["version_month", "category", "fiscal_year"])
    path = output_path or f"{new_run_dir(spark, 'scorecard_history')}/category_scorecard_history"
    return write_table_atomically(history, path)
