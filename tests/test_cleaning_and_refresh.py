"""Cleaning, copying, publishing and the resumable refresh."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from grossnet.plans import cleaning, profiling, refresh
from grossnet.sources.catalog import same_multiset
from grossnet.sources.publish import current_version, read_published
from grossnet.sources.tables import read_table
from tests.conftest import write_tables

D = dt.date


def _dirty_root(spark, path):
    # rows made up for the test, with deliberately unconvertible codes, years and quantities
    return write_tables(spark, path, {
        "fact_sales_monthly": [
            dict(date=D(2020, 1, 1), product_code="P1", customer_code=1, sold_quantity=40000),
            dict(date=D(2020, 1, 1), product_code="P1", customer_code=1, sold_quantity=5),
            dict(date=D(2020, 1, 1), product_code="P1", customer_code=1, sold_quantity=5),
            dict(date=None, product_code="P2", customer_code=3_000_000_000, sold_quantity=None)],
        "pre_invoice_deductions": [
            dict(customer_code=" 7", fiscal_year=2020, pre_invoice_discount_pct=Decimal("0.1")),
            dict(customer_code="N/A", fiscal_year=2020, pre_invoice_discount_pct=Decimal("0.1")),
            dict(customer_code="8", fiscal_year=40000, pre_invoice_discount_pct=Decimal("0.1"))],
        "post_invoice_deductions": [
            dict(customer_code="1", product_code="P1", date=D(2020, 12, 1), discounts_pct=Decimal("0.1")),
            dict(customer_code="1", product_code="P1", date=D(2021, 1, 1), discounts_pct=Decimal("0.1")),
            dict(customer_code="1", product_code="P1", date=None, discounts_pct=Decimal("0.1"))],
    })


def test_clean_keeps_or_quarantines_every_row(spark, scratch):
    root = _dirty_root(spark, f"{scratch}/in")
    out = f"{scratch}/out"
    counts = {r.table_name: r
              for r in cleaning.clean_and_validate_tables(spark, root, out_root=out).collect()}
    sales = counts["fact_sales_monthly"]
    assert (sales.rows_in, sales.rows_kept, sales.rows_quarantined) == (4, 2, 2)
    pre = counts["pre_invoice_deductions"]
    assert (pre.rows_in, pre.rows_kept, pre.rows_quarantined) == (3, 1, 2)
    assert all(r.rows_in == r.rows_kept + r.rows_quarantined for r in counts.values())
    written = sorted((r.table_name, r.column_name, r.raw_value)
                     for r in spark.read.parquet(f"{out}/quarantine/fact_sales_monthly").collect())
    assert written == [("fact_sales_monthly", "customer_code", "3000000000"),
                       ("fact_sales_monthly", "sold_quantity", "40000")]
    values = sorted((r.table_name, r.column_name, r.raw_value)
                    for r in cleaning.quarantined_rows(spark, root).collect())
    assert values == [("fact_sales_monthly", "customer_code", "3000000000"),
                      ("fact_sales_monthly", "sold_quantity", "40000"),
                      ("pre_invoice_deductions", "customer_code", "N/A"),
                      ("pre_invoice_deductions", "fiscal_year", "40000")]


def test_split_halves_are_disjoint_and_cover_dated_rows(spark, scratch):
    root = _dirty_root(spark, scratch)
    halves = refresh.split_deductions_by_year(spark, root, cutoff=2020).collect()
    assert sorted((r.half, r.date) for r in halves) == [("18_20", D(2020, 12, 1)),
                                                       ("21_22", D(2021, 1, 1))]
    counts = {r.half: r.rows for r in profiling.split_counts(spark, root).collect()}
    assert counts == {"18_20": 1, "21_22": 1}


def test_consolidate_copies_every_row(spark, sf0001):
    rows = refresh.consolidate_rate_tables(spark, sf0001, namespace="consolidated_test").collect()
    assert len(rows) == 5 and all(r.matches for r in rows)
    again = refresh.consolidate_rate_tables(spark, sf0001, namespace="consolidated_test").collect()
    assert sorted(rows) == sorted(again)
    copied = spark.table("consolidated_test.gross_price")
    assert dict(copied.dtypes)["gross_price"] == "decimal(15,10)"


def test_publish_round_trip(spark, odd, scratch):
    rows = refresh.publish_tables(spark, odd, target_root=f"{scratch}/set").collect()
    assert len(rows) == 10
    assert all(r.same_schema and r.same_rows and r.rows_read == r.rows_written for r in rows)


def test_same_multiset_sees_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert same_multiset(a, a) and not same_multiset(a, b)


def test_same_multiset_tells_columns_of_nulls_apart_and_shuffles_no_rows(spark, monkeypatch):
    rows = [("x", None), (None, "y"), ("x", "y")]
    a = spark.createDataFrame(rows, "a string, b string")
    moved = spark.createDataFrame([(None, "x"), *rows[1:]], "a string, b string")
    assert same_multiset(a, spark.createDataFrame(rows[::-1], a.schema)) and not same_multiset(a, moved)
    # grouping on the columns would send every row through a shuffle
    whole = type(a).groupBy
    monkeypatch.setattr(type(a), "groupBy", lambda df, *columns: whole(df) if not columns else None)
    assert same_multiset(a, a)


def test_load_table_set_discovers_new_tables(spark, sf0001, scratch):
    write_tables(spark, scratch, {})
    spark.range(3).write.parquet(f"{scratch}/extra_table.parquet")
    counts = {r.table_name: r.rows for r in refresh.load_table_set(spark, scratch).collect()}
    assert counts["extra_table"] == 3 and counts["dim_market"] == 0 and len(counts) == 11


def test_refresh_resumes_after_a_stop(spark, sf0001, scratch):
    whole = refresh.end_to_end_refresh(spark, sf0001, run_root=f"{scratch}/whole")
    expected = sorted(whole.collect())
    assert len(expected) == 11
    # a run that stopped after two stages: its progress shows copy and narrow done
    stopped = refresh.Refresh(spark, sf0001, f"{scratch}/stopped")
    stopped.stage_copy()
    stopped._mark("copy")
    stopped.stage_narrow()
    stopped._mark("narrow")
    resumed = refresh.end_to_end_refresh(spark, sf0001, run_root=f"{scratch}/stopped")
    assert sorted(resumed.collect()) == expected
    fact_a = read_published(spark, f"{scratch}/whole/published/fact_sales_monthly")
    fact_b = read_published(spark, f"{scratch}/stopped/published/fact_sales_monthly")
    assert same_multiset(fact_a, fact_b)
    # a rerun over a finished run publishes nothing new
    before = current_version(spark, f"{scratch}/stopped/published/fact_sales_monthly")
    refresh.end_to_end_refresh(spark, sf0001, run_root=f"{scratch}/stopped").collect()
    assert current_version(spark, f"{scratch}/stopped/published/fact_sales_monthly") == before


def test_narrowed_facts_keep_every_row(spark, odd, scratch):
    narrowed = refresh.narrow_facts_with_fiscal_year(spark, odd, out_root=scratch)
    assert narrowed.count() == read_table(spark, odd, "fact_sales_monthly").count()
    assert narrowed.columns == ["date", "product_code", "customer_code", "sold_quantity",
                                "ingested_at", "fiscal_year"]
    sept = narrowed.where(F.col("date") == "2020-09-01").select("fiscal_year").distinct().collect()
    assert [r[0] for r in sept] == [2021]


def test_published_facts_are_laid_out_by_fiscal_year(spark, sf0001, scratch):
    import os
    refresh.end_to_end_refresh(spark, sf0001, run_root=scratch).collect()
    fact = read_published(spark, f"{scratch}/published/fact_sales_monthly")
    version_dirs = os.listdir(f"{scratch}/published/fact_sales_monthly/data")
    assert len(version_dirs) == 1
    layout = os.listdir(f"{scratch}/published/fact_sales_monthly/data/{version_dirs[0]}")
    assert any(d.startswith("fiscal_year=") for d in layout)
    one_year = fact.where("fiscal_year = 2020")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        one_year.explain()
    assert "PartitionFilters: [isnotnull(fiscal_year" in out.getvalue()
    assert one_year.count() > 0
    # the folder-per-year column reads back with its written type
    assert dict(fact.dtypes)["fiscal_year"] == "smallint"
