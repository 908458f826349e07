"""Product category reports: revenue and profit grids, rankings, P&L totals,
margins, profit shares and the cost/profit correlation.

Every report aggregates first (partial aggregation on the map side, one
shuffle on the small group key) and applies windows, grids and rankings only
to the aggregated rows, which number categories x years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions.fiscal import in_fiscal_year
from grossnet.functions.numeric import (millions, percent_of, round_half_even,
                                        zero_if_invalid)
from grossnet.operators.grid import fill_grid, year_grid
from grossnet.operators.grouping import ordered_concat
from grossnet.operators.joins import never_broadcast
from grossnet.operators.ranking import dense_rank_desc, global_top_n, top_n_per_group
from grossnet.operators.pnl import unit_cost_lookup
from grossnet.operators.stats import correlation_matrix, pearson_correlation
from grossnet.plans.common import (gross_rows_of, materialize, pnl_of, pnl_totals, sum0, tables,
                                  with_category)
from grossnet.sources.tables import TableSet

PNL_TOTALS = ["manufacturing_cost", "cost_of_goods", "gross_sales", "net_sales",
              "net_profit"]
MILLIONS = [f"{m}_millions" for m in PNL_TOTALS]
MARGINS = ["manufacturing_gross_margin_pct", "gross_margin_pct",
           "net_profit_gross_sales_margin_pct", "net_profit_net_sales_margin_pct"]


# -- dense yearly grids -------------------------------------------------------

def _dense_category_totals(rows: DataFrame, dim_product: DataFrame, measure: str,
                           out: str) -> DataFrame:
    """Rounded millions of ``measure`` for every category x occurring fiscal year."""
    rows = rows.where(F.col("category").isNotNull() & F.col("fiscal_year").isNotNull())
    totals = materialize(rows.groupBy("fiscal_year", "category").agg(F.sum(measure).alias("_sum")))
    # the years of the totals are the years of the rows; reading them from the
    # materialized aggregate keeps the sales fact to a single scan
    grid = year_grid(dim_product, "category", totals)
    filled = fill_grid(grid, totals, ["category", "fiscal_year"], ["_sum"])
    return filled.select(F.col("fiscal_year").cast("smallint").alias("fiscal_year"),
                         "category",
                         round_half_even(millions("_sum"), 4).alias(out))


def revenue_by_category_of(t: TableSet) -> DataFrame:
    rows = with_category(gross_rows_of(t, ()), t["dim_product"])
    return _dense_category_totals(rows, t["dim_product"], "gross_sales",
                                  "gross_sales_millions")


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales in millions per fiscal year and category, unsold categories at 0."""
    return revenue_by_category_of(tables(spark, root))


def profit_by_category_of(t: TableSet) -> DataFrame:
    totals = pnl_totals(pnl_of(t), ["product_code", "fiscal_year"], ["net_profit"])
    return _dense_category_totals(with_category(totals, t["dim_product"]), t["dim_product"], "net_profit",
                                  "net_profit_millions")


def profit_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Net profit in millions per fiscal year and category, unsold categories at 0."""
    return profit_by_category_of(tables(spark, root))


# -- yearly top-n ---------------------------------------------------------------

def top_n_categories(dense: DataFrame, measure: str, n: int) -> DataFrame:
    """The first n categories per fiscal year by ``measure`` (ties by category),
    then dense-ranked among the kept rows."""
    kept = top_n_per_group(dense, ["fiscal_year"],
                           [F.col(measure).desc(), F.col("category").asc()], n,
                           position=None)
    ranked = dense_rank_desc(kept, ["fiscal_year"], measure)
    return ranked.select("fiscal_year", "rank", "category", measure)


def top_categories_by_revenue(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n categories with the highest gross sales per fiscal year, dense-ranked.

    The cut is taken on the rounded values, earlier category first on a tie,
    and only the kept rows are ranked (values 5, 9, 5, 5, 9 keep 9, 9, 5 with
    ranks 1, 1, 2).
    """
    return top_n_categories(revenue_by_category(spark, root), "gross_sales_millions", n)


def top_categories_by_profit(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n categories with the highest net profit per fiscal year, dense-ranked."""
    return top_n_categories(profit_by_category(spark, root), "net_profit_millions", n)


def top_category_history(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """All years of revenue for every category that was ever in a year's top n."""
    return history_of_top(materialize(revenue_by_category(spark, root)), n)


def history_of_top(revenue: DataFrame, n: int = 3) -> DataFrame:
    top = top_n_categories(revenue, "gross_sales_millions", n).select("category")
    return (revenue.join(top, "category", "left_semi")
            .select("category", "fiscal_year", "gross_sales_millions"))


def year_profit_by_category(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """One fiscal year's net profit per category (all categories), ascending."""
    t = tables(spark, root)
    totals = pnl_totals(pnl_of(t).where(in_fiscal_year("date", year)), ["product_code"], ["net_profit"])
    rows = with_category(totals, t["dim_product"])
    totals = (rows.where(F.col("category").isNotNull())
              .groupBy("category").agg(F.sum("net_profit").alias("_sum")))
    cats = t["dim_product"].select("category").where(F.col("category").isNotNull()).distinct()
    filled = fill_grid(cats, totals, ["category"], ["_sum"])
    out = filled.select("category", millions("_sum").alias("net_profit_millions"))
    w = Window.orderBy(F.col("net_profit_millions").asc(), F.col("category").asc())
    return out.withColumn("position", F.row_number().over(w))


# -- category P&L totals and what is derived from them ------------------------------

def category_pnl_units(t: TableSet, year: int | None = None) -> DataFrame:
    """P&L sums in units per observed (category, fiscal_year), of one ``year`` if given.

    The totals are joined again to the unit manufacturing cost; its sum counts
    the unit cost once per P&L row, not times quantity, as the cost report always has.
    """
    rows = pnl_of(t) if year is None else pnl_of(t).where(in_fiscal_year("date", year))
    return category_sums(t, pnl_totals(rows, ["product_code", "fiscal_year"], PNL_TOTALS[1:]))


def category_sums(t: TableSet, totals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``PNL_TOTALS`` per category, fiscal year and ``by`` from totals per product."""
    rows = totals.join(never_broadcast(unit_cost_lookup(t["manufacturing_cost"])), ["product_code", "fiscal_year"], "left") \
        .withColumn("manufacturing_cost", F.col("manufacturing_cost") * F.col("rows"))
    rows = with_category(rows, t["dim_product"])
    rows = rows.where(F.col("category").isNotNull() & F.col("fiscal_year").isNotNull())
    return rows.groupBy("category", "fiscal_year", *by).agg(*[sum0(m) for m in PNL_TOTALS])


def category_pnl_of(t: TableSet, year: int | None = None) -> DataFrame:
    units = category_pnl_units(t, year)
    return units.select("category", "fiscal_year",
                        *[millions(m).alias(f"{m}_millions") for m in PNL_TOTALS])


def category_pnl(spark: SparkSession, root: str) -> DataFrame:
    """P&L totals in millions per category and fiscal year with sales rows."""
    return category_pnl_of(tables(spark, root))


def _margins(df: DataFrame, suffix: str = "_millions") -> list:
    g, m, c = (F.col(f"gross_sales{suffix}"), F.col(f"manufacturing_cost{suffix}"),
               F.col(f"cost_of_goods{suffix}"))
    p, n = F.col(f"net_profit{suffix}"), F.col(f"net_sales{suffix}")
    return [zero_if_invalid(percent_of(g - m, g)).alias(MARGINS[0]),
            zero_if_invalid(percent_of(g - c, g)).alias(MARGINS[1]),
            zero_if_invalid(percent_of(p, g)).alias(MARGINS[2]),
            zero_if_invalid(percent_of(p, n)).alias(MARGINS[3])]


def margins_of(cp: DataFrame) -> DataFrame:
    return cp.select("category", "fiscal_year", *MILLIONS, *_margins(cp))


def category_margins(spark: SparkSession, root: str) -> DataFrame:
    """The four margin ratios of the category totals (0 when undefined)."""
    return margins_of(category_pnl(spark, root))


def focus_category_margins(spark: SparkSession, root: str,
                           categories: list[str] | None = None) -> DataFrame:
    """Category margins for a chosen, ordered list of categories.

    Without a list, the five categories with the largest manufacturing cost
    over all years are chosen and shown in ascending name order.
    """
    t = tables(spark, root)
    margins = materialize(margins_of(category_pnl_of(t)))
    if categories is None:
        totals = margins.groupBy("category").agg(
            F.sum("manufacturing_cost_millions").alias("_cost"))
        chosen = global_top_n(totals, [F.col("_cost").desc(), F.col("category").asc()], 5,
                              position="_pos")
        order = chosen.select(
            "category",
            (F.row_number().over(Window.orderBy("category")) - 1).alias("category_order"))
    else:
        order = spark.createDataFrame(
            [(c, i) for i, c in enumerate(categories)],
            "category string, category_order int")
    out = margins.join(order, "category", "inner")
    return out.select("category", F.col("category_order").cast("int"), "fiscal_year",
                      *MILLIONS, *MARGINS)


def profit_share_of(cp: DataFrame) -> DataFrame:
    year_total = F.sum("net_profit_millions").over(Window.partitionBy("fiscal_year"))
    return cp.select("category", "fiscal_year", "net_profit_millions",
                     percent_of(F.col("net_profit_millions"), year_total)
                     .alias("net_profit_percentage"))


def profit_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its fiscal year's net profit (may be < 0 or > 100)."""
    return profit_share_of(category_pnl(spark, root))


def year_share_ranking(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """One fiscal year's category profit shares, largest first."""
    shares = profit_share_of(category_pnl_of(tables(spark, root), year))
    w = Window.orderBy(F.col("net_profit_percentage").desc_nulls_last(),
                       F.col("category").asc())
    return shares.select(F.row_number().over(w).alias("position"), "category",
                         "net_profit_millions", "net_profit_percentage")


def share_breakdown(spark: SparkSession, root: str, year: int = 2021,
                    min_pct: float = 3.0) -> DataFrame:
    """One year's profit per category with its share and a small-share flag."""
    rows = year_profit_by_category(spark, root, year)
    total = F.sum("net_profit_millions").over(Window.partitionBy())
    shares = rows.select("category", "net_profit_millions",
                         percent_of(F.col("net_profit_millions"), total).alias("share_pct"))
    return shares.withColumn("small", F.coalesce(F.col("share_pct") < F.lit(min_pct),
                                                 F.lit(False)))


def category_year_matrix(spark: SparkSession, root: str, measure: str = "net_profit",
                         years: list[int] | None = None) -> DataFrame:
    """Category x fiscal year table of one P&L measure (millions), one column per year."""
    years = list(years or [2018, 2019, 2020, 2021, 2022])
    col = f"{measure}_millions"
    cp = category_pnl(spark, root).where(F.col("fiscal_year").isin(years))
    wide = cp.groupBy("category").pivot("fiscal_year", years).agg(F.first(col))
    return wide.select("category", *[F.col(str(y)).cast("double").alias(f"fy_{y}")
                                     for y in years])


# -- correlation ------------------------------------------------------------

COST_PROFIT = ["manufacturing_cost_millions", "net_profit_millions"]


def cost_profit_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of category manufacturing cost and net profit totals."""
    return pearson_correlation(category_pnl(spark, root), *COST_PROFIT)


def cost_profit_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """2x2 Pearson matrix of category manufacturing cost and net profit totals."""
    return correlation_matrix(category_pnl(spark, root), COST_PROFIT)


# -- scorecard -----------------------------------------------------------------

def scorecard_of(units: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Margins, profit share and revenue rank within each fiscal year and ``by``."""
    year = Window.partitionBy(*by, "fiscal_year")
    return units.select(
        *by, "category", F.col("fiscal_year").cast("smallint").alias("fiscal_year"),
        "gross_sales", "net_sales", "cost_of_goods", "net_profit", "manufacturing_cost",
        *_margins(units, suffix=""),
        percent_of(F.col("net_profit"), F.sum("net_profit").over(year)).alias("profit_share_pct"),
        F.dense_rank().over(year.orderBy(F.col("gross_sales").desc())).cast("int").alias("revenue_rank"))


def category_scorecard(spark: SparkSession, root: str,
                       output_path: str | None = None) -> DataFrame:
    """Per category and fiscal year: P&L totals, margins, profit share and
    revenue rank, written as a table and returned as read back from it."""
    from grossnet.sources.publish import write_table_atomically
    from grossnet.session import new_run_dir
    path = output_path or f"{new_run_dir(spark, 'category_scorecard')}/category_scorecard"
    return write_table_atomically(scorecard_of(category_pnl_units(tables(spark, root))), path)


# -- growth, seasonality, anomalies ------------------------------------------------

def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year gross sales growth per category over the dense year grid."""
    t = tables(spark, root)
    rows = with_category(gross_rows_of(t, ()), t["dim_product"])
    rows = rows.where(F.col("category").isNotNull() & F.col("fiscal_year").isNotNull())
    totals = materialize(rows.groupBy("fiscal_year", "category")
                         .agg(F.sum("gross_sales").alias("gross_sales")))
    grid = fill_grid(year_grid(t["dim_product"], "category", totals), totals,
                     ["category", "fiscal_year"], ["gross_sales"])
    prev = grid.select("category", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                       F.col("gross_sales").alias("_prev"))
    out = grid.join(prev, ["category", "fiscal_year"], "left")
    return out.select("category", F.col("fiscal_year").cast("smallint").alias("fiscal_year"),
                      "gross_sales",
                      percent_of(F.col("gross_sales") - F.col("_prev"), F.col("_prev"))
                      .alias("growth_pct"))


def _category_rows_all(t: TableSet) -> DataFrame:
    """Gross sales rows with category by left join (nothing dropped)."""
    return with_category(gross_rows_of(t), t["dim_product"])


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal gross sales profile per category and calendar month over the
    complete fiscal years (those with sales dated in all twelve months)."""
    t = tables(spark, root)
    rows = _category_rows_all(t).where(F.col("date").isNotNull())
    # one aggregate of the sales rows; everything below is derived from it
    sums = materialize(rows.groupBy("category", "fiscal_year",
                                    F.month("date").alias("month_number"))
                       .agg(F.sum("gross_sales").alias("gross_sales")))
    complete = (sums.groupBy("fiscal_year")
                .agg(F.count_distinct("month_number").alias("_months"))
                .where(F.col("_months") == 12).select("fiscal_year"))
    kept = sums.join(complete, "fiscal_year", "left_semi")
    per_month = kept.groupBy("category", "month_number").agg(F.sum("gross_sales").alias("gross_sales"))
    # every category with rows in those years gets all twelve months (0 when unsold)
    grid = (kept.select("category").distinct()
            .select("category", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number")))
    monthly = grid.join(per_month, grid.category.eqNullSafe(per_month.category)
                        & (grid.month_number == per_month.month_number), "left").select(
        grid.category, grid.month_number,
        F.coalesce(per_month.gross_sales, F.lit(0.0)).alias("gross_sales"))
    total = F.sum("gross_sales").over(Window.partitionBy("category"))
    return monthly.select("category", F.col("month_number").cast("int"), "gross_sales",
                          F.try_divide(F.col("gross_sales"), total / F.lit(12.0))
                          .alias("seasonal_index"))


def _sorted_median(values) -> "Column":
    """Median of a sorted array: the middle value, or the mean of the two middle ones."""
    n = F.size(values)
    lower = F.element_at(values, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(values, F.ceil((n + 1) / 2).cast("int"))
    return (lower + upper) / F.lit(2.0)


def sales_anomalies(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Months whose category gross sales lie more than k median absolute
    deviations from the category's median month.

    The sales rows are aggregated once to (category, month); the month list,
    the dense grid and the per-category median and deviation all come from
    that aggregate.  A category's monthly values (one per calendar month, so
    bounded by the calendar) are sorted in an array to take both medians.
    """
    t = tables(spark, root)
    sums = materialize(_category_rows_all(t).groupBy("category", "date")
                       .agg(F.sum("gross_sales").alias("gross_sales")))
    dated = sums.where(F.col("date").isNotNull())
    month_list = dated.agg(F.sort_array(F.collect_set("date"))).scalar()
    grid = sums.select("category").distinct().select("category",
                                                      F.explode(month_list).alias("date"))
    found = dated.select(F.col("category").alias("_c"), F.col("date").alias("_d"),
                         F.col("gross_sales").alias("_s"))
    monthly = grid.join(found, F.col("category").eqNullSafe(F.col("_c"))
                        & (F.col("date") == F.col("_d")), "left").select(
        "category", "date", F.coalesce(F.col("_s"), F.lit(0.0)).alias("gross_sales"))
    values = monthly.groupBy("category").agg(F.sort_array(F.collect_list("gross_sales")).alias("_v"))
    median = _sorted_median(F.col("_v"))
    stats = values.select("category", median.alias("median"), "_v").select(
        "category", "median",
        _sorted_median(F.sort_array(F.transform("_v", lambda x: F.abs(x - F.col("median")))))
        .alias("mad"))
    stats = stats.withColumnRenamed("category", "_c")
    out = monthly.join(stats, F.col("category").eqNullSafe(F.col("_c"))).drop("_c")
    deviation = F.abs(F.col("gross_sales") - F.col("median"))
    flag = F.when(F.col("mad") == 0, deviation > 0).otherwise(deviation > F.lit(k) * F.col("mad"))
    return out.select("category", "date", "gross_sales", "median", "mad",
                      flag.alias("is_anomaly"))


# -- product level ---------------------------------------------------------------

def top_products_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n products with the highest total gross sales in each category."""
    t = tables(spark, root)
    rows = with_category(gross_rows_of(t, ()), t["dim_product"]).where(F.col("category").isNotNull())
    totals = rows.groupBy("category", "product_code").agg(sum0("gross_sales"))
    top = top_n_per_group(totals, ["category"],
                          [F.col("gross_sales").desc(), F.col("product_code").asc()], n)
    return top.select("category", F.col("position").cast("int"), "product_code", "gross_sales")


def category_product_list(spark: SparkSession, root: str) -> DataFrame:
    """Each category's distinct product names as one sorted comma-separated list."""
    prod = tables(spark, root)["dim_product"].where(F.col("category").isNotNull())
    return ordered_concat(prod, ["category"], "product", ",", "products", "product_count")


def distinct_product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (division, segment, category) combinations, nulls included."""
    return tables(spark, root)["dim_product"].select("division", "segment", "category").distinct()


def encode_categories(spark: SparkSession, root: str,
                      domain: list[str] | None = None) -> DataFrame:
    """Product categories bound to an ordered domain of zero-based codes."""
    prod = tables(spark, root)["dim_product"]
    if domain is None:
        codes = (prod.select("category").where(F.col("category").isNotNull()).distinct()
                 .select("category",
                         (F.row_number().over(Window.orderBy("category")) - 1)
                         .cast("int").alias("category_code")))
    else:
        codes = spark.createDataFrame([(c, i) for i, c in enumerate(domain)],
                                      "category string, category_code int")
    return (prod.select("product_code", "category")
            .join(codes, "category", "left")
            .select("product_code", "category", "category_code"))
