"""Shared pieces of the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.operators import pnl as P
from grossnet.operators.joins import never_broadcast, spread_left_join
from grossnet.session import shared_work_dir
from grossnet.sources.tables import TableSet


def tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def pnl_of(t: TableSet, extra: list[str] | None = None,
           keep: list[str] | None = None) -> DataFrame:
    """The enriched sales fact over the table set."""
    return P.sales_pnl(t["fact_sales_monthly"], t["gross_price"],
                       t["pre_invoice_deductions"], t["post_invoice_deductions"],
                       t["manufacturing_cost"], t["dim_customer"], t["freight_cost"],
                       extra=extra, keep=keep)


def gross_rows_of(t: TableSet, by: tuple[str, ...] = ("date",)) -> DataFrame:
    """Units and gross sales per product, fiscal year and ``by`` (price lookup alone).
    Without the month there is a twelfth of the rows.

    Quantities are summed before the price is joined; repeated prices still multiply their
    product's rows.  Sums per year are small and are begun where the sales rows are read.
    A product's month has few rows in any one file, so sums per month would fill a reading
    task's memory with nearly as many groups as rows: these rows are dealt out first.
    """
    keys = ["product_code", *by, "fiscal_year"]
    rows = P.sales_rows(t["fact_sales_monthly"])
    if by:
        rows = rows.repartition(*keys)
    units = rows.groupBy(*keys).agg(F.sum("sold_quantity").alias("sold_quantity"))
    return P.with_gross_sales(units, t["gross_price"])


def pnl_totals(rows: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """Sums of P&L ``measures`` per ``by`` (null when all are null) and the number of
    ``rows``.  Dimensions are joined to these few rows instead of the P&L rows; a
    repeated dimension key multiplies a sum as it would multiply the rows."""
    return rows.groupBy(*by).agg(F.count("*").alias("rows"), *[F.sum(m).alias(m) for m in measures])


def with_category(df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Left join to the product dimension's category; repeated codes multiply rows."""
    return spread_left_join(df, never_broadcast(dim_product.select("product_code", "category")),
                            ["product_code"], ["customer_code", "date"])


def sum0(col: str, alias: str | None = None):
    """Sum skipping nulls, 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0.0)).alias(alias or col)


def materialize(df: DataFrame) -> DataFrame:
    """Write a small aggregate once to the shared checkpoint folder and read it
    from there.

    Used where an aggregate feeds several branches of a report (its list of
    years, its grid and its values): the sales scan below it then runs once,
    and the reliable checkpoint survives the loss of an executor.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
