"""A key account holding a third of the sales rows: with broadcasts turned off,
the P&L joins shuffle on their lookup keys, and salting must keep any single
partition from holding the hot key's rows while leaving the result unchanged."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from grossnet.operators.pnl import best_rows, pnl_rows, sales_rows
from grossnet.plans import categories
from grossnet.plans.common import gross_rows_of, tables
from grossnet.plans.estimates import fiscal_year_outlook, missing_rate_estimates
from grossnet.plans.pnl_jobs import missed_lookups, multiplied_sales_rows
from grossnet.sources.schemas import RAW_SCHEMAS
from tests.conftest import write_tables

HOT = 1000000000


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled",
            "spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _tables(spark):
    # sales, customers and rates made up for the test
    customers = [HOT] + list(range(2, 202))
    rows = []
    for i in range(30_000):
        customer = HOT if i % 3 == 0 else customers[1 + i % 200]
        rows.append((dt.date(2020, 1 + i % 12, 1), f"P{i % 40}", customer, 1 + i % 9))
    fact = spark.createDataFrame(rows, "date date, product_code string, customer_code bigint, "
                                       "sold_quantity int")
    schema = {n: RAW_SCHEMAS[n] for n in RAW_SCHEMAS}
    price = spark.createDataFrame([(f"P{p}", y, Decimal("2.5")) for p in range(40)
                                   for y in (2020, 2021)], schema["gross_price"])
    cost = spark.createDataFrame([(f"P{p}", y, Decimal("1.5")) for p in range(40)
                                  for y in (2020, 2021)], schema["manufacturing_cost"])
    pre = spark.createDataFrame([(str(c), y, Decimal("0.1")) for c in customers
                                 for y in (2020, 2021)], schema["pre_invoice_deductions"])
    post = spark.createDataFrame([(str(c), p, d, Decimal("0.05"), Decimal("0.01"))
                                  for (d, p, c, _) in rows[:5000]],
                                 schema["post_invoice_deductions"]).distinct()
    dim = spark.createDataFrame([(c, f"c{c}", "M1" if c == HOT else f"M{c % 5}", "Web Shop", None)
                                 for c in customers], schema["dim_customer"])
    freight = spark.createDataFrame([(f"M{m}", y, Decimal("0.02"), Decimal("0.01"))
                                     for m in range(5) for y in (2020, 2021)],
                                    schema["freight_cost"])
    return fact, price, pre, post, cost, dim, freight


def _largest_partition_share(df) -> float:
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    return max(r["count"] for r in sizes) / sum(r["count"] for r in sizes)


def test_salting_splits_the_hot_key(spark, no_broadcast):
    fact, price, pre, post, cost, dim, freight = _tables(spark)
    plain = pnl_rows(sales_rows(fact), price, pre, post, cost, dim, freight, buckets=1)
    salted = pnl_rows(sales_rows(fact), price, pre, post, cost, dim, freight, buckets=8)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    # the last shuffle is keyed on (market, fiscal_year): without salt the hot
    # market's larger year (47 % x 8/12 of the rows) sits in one partition; with
    # salt it is spread over several
    assert _largest_partition_share(plain) > 0.3
    assert _largest_partition_share(salted) < 0.2


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_lookups_are_repeated_on_request_only(spark):
    # a repeated lookup looks as small as before to Spark and would be broadcast with all its repeats
    fact, *lookups = _tables(spark)
    assert "explode" not in _plan(pnl_rows(sales_rows(fact), *lookups))
    assert "explode" in _plan(pnl_rows(sales_rows(fact), *lookups, buckets=8))


def test_match_counts_are_joined_without_repeats(spark, scratch):
    assert "explode" not in _plan(missed_lookups(spark, write_tables(spark, scratch, {})))


@pytest.mark.parametrize("job", [categories.category_pnl, categories.top_categories_by_revenue, multiplied_sales_rows])
def test_rates_and_products_stay_out_of_the_driver(spark, scratch, job, monkeypatch):
    # without rows every lookup looks small enough to broadcast
    monkeypatch.setattr(categories, "materialize", lambda df: df)
    plan = _plan(job(spark, write_tables(spark, scratch, {})))
    assert "SortMergeJoin" in plan and not _broadcast_rates(plan)


def _broadcast_rates(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line
            and ("product_code" in line or "customer_code" in line and "fiscal_year" in line)]


@pytest.mark.parametrize("job", [fiscal_year_outlook, missing_rate_estimates])
def test_rates_of_other_periods_stay_out_of_the_driver(spark, scratch, job):
    # one sale made up for the test, so that there is a running fiscal year
    sale = {"date": dt.date(2021, 9, 1), "product_code": "P1", "customer_code": 1, "sold_quantity": 1}
    plan = _plan(job(spark, write_tables(spark, scratch, {"fact_sales_monthly": [sale]})))
    assert "SortMergeJoin" in plan and not _broadcast_rates(plan)


def test_rows_with_few_repeats_are_dealt_out_before_they_are_grouped(spark, scratch):
    # grouping them where they are read holds a whole input file's rows in memory
    t = tables(spark, write_tables(spark, scratch, {}))
    deductions = best_rows(t["post_invoice_deductions"], ["date", "product_code", "customer_code"],
                           ["discounts_pct", "other_deductions_pct"])
    for grouped in (gross_rows_of(t), deductions):
        above, dealt, below = _plan(grouped).rpartition("REPARTITION_BY_COL")
        assert dealt and "Aggregate" in above and "Aggregate" not in below
    # a product's year has many rows in every file
    assert "REPARTITION_BY_COL" not in _plan(gross_rows_of(t, ()))
