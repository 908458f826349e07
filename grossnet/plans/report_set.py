"""The analysis reports as one published set.

All reports derive from four small totals of the same table set, so they agree with each
other.  The totals are published first, as a set of their own: a run that was stopped
continues from them, whatever has happened to the input tables since.  The reports then
become visible together, by one commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.plans import categories as C
from grossnet.plans.common import tables
from grossnet.plans.costs import avg_unit_cost_of, top_costs_of
from grossnet.session import new_run_dir
from grossnet.sources.publish import publish_set, read_set
from grossnet.sources.tables import TableSet


def report_totals(t: TableSet) -> dict[str, DataFrame]:
    return {"revenue": C.revenue_by_category_of(t), "profit": C.profit_by_category_of(t),
            "pnl": C.category_pnl_of(t), "unit_cost": avg_unit_cost_of(t)}


def reports_of(totals: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each report as the job of the same name returns it by default."""
    return {
        "top_categories_by_revenue": C.top_n_categories(totals["revenue"], "gross_sales_millions", 3),
        "top_categories_by_profit": C.top_n_categories(totals["profit"], "net_profit_millions", 3),
        "top_category_history": C.history_of_top(totals["revenue"]),
        "top_unit_costs": top_costs_of(totals["unit_cost"]),
        "category_margins": C.margins_of(totals["pnl"]),
        "profit_share": C.profit_share_of(totals["pnl"]),
        "cost_profit_correlation": C.pearson_correlation(totals["pnl"], *C.COST_PROFIT),
    }


def long_form(name: str, report: DataFrame) -> DataFrame:
    """One row (report, fiscal_year, category, measure, value) per row and value column."""
    report = report.withColumnRenamed("cost_year", "fiscal_year")
    keys = {"fiscal_year": "smallint", "category": "string"}
    values = [c for c in report.columns if c not in keys]
    return report.select(
        *[(F.col(k) if k in report.columns else F.lit(None)).cast(kind).alias(k) for k, kind in keys.items()],
        *[F.col(v).cast("double").alias(v) for v in values]) \
        .unpivot(list(keys), values, "measure", "value").select(F.lit(name).alias("report"), *keys, "measure", "value")


def analysis_report_set(spark: SparkSession, root: str, target: str | None = None, run: str | None = None) -> DataFrame:
    """Compute all analysis reports over one state of the tables, publish them together
    under ``target`` and return them as read back, in long form.

    ``run`` is the folder in which this run keeps its progress; pass the same one again to
    continue after a stop.  A new run folder starts from the tables as they are.
    """
    run = run or new_run_dir(spark, "report_run")
    target = target or f"{run}/reports"
    totals = read_set(spark, f"{run}/totals")
    if totals is None:
        publish_set(report_totals(tables(spark, root)), f"{run}/totals")
        totals = read_set(spark, f"{run}/totals")
    publish_set(reports_of(totals), target)
    return reduce(DataFrame.unionByName, [long_form(name, df) for name, df in read_set(spark, target).items()])
