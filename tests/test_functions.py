"""Column functions and small operators on rows built in the test."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from grossnet.functions import fiscal_date, fiscal_year, parse_int_code, round_half_even
from grossnet.operators.stats import correlation_matrix, pearson_correlation
from grossnet.plans.categories import top_n_categories


def test_fiscal_year_and_date(spark):
    df = spark.createDataFrame([(dt.date(2020, 10, 31),), (dt.date(2020, 8, 1),),
                                (dt.date(2020, 9, 1),), (None,)], "d date")
    rows = df.select(fiscal_year("d").alias("fy"), fiscal_date("d").alias("fd")).collect()
    assert [(r.fy, r.fd) for r in rows] == [
        (2021, dt.date(2021, 2, 28)), (2020, dt.date(2020, 8, 1)),
        (2021, dt.date(2021, 1, 1)), (None, None)]


def test_round_half_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(0.00015,), (0.00025,), (-0.00004,), (1.23456,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 4)).collect()]
    assert got == [0.0001, 0.0002, 0.0, 1.2346]
    assert str(got[2]) == "0.0"


def test_parse_int_code(spark):
    # codes made up for the test, deliberately malformed
    df = spark.createDataFrame([(" 12",), ("N/A",), ("-3",), ("99999999999",), ("\t7 ",), (None,),
                                ("1.0",)], "c string")
    got = [r[0] for r in df.select(parse_int_code("c", "int")).collect()]
    assert got == [12, None, -3, None, 7, None, None]


def test_top_n_keeps_first_rows_then_dense_ranks(spark):
    df = spark.createDataFrame([(2020, c, v) for c, v in
                                [("a", 5.0), ("b", 9.0), ("c", 5.0), ("d", 5.0), ("e", 9.0)]],
                               "fiscal_year int, category string, m double")
    got = [(r.category, r.rank) for r in top_n_categories(df, "m", 3).orderBy("rank", "category").collect()]
    assert got == [("b", 1), ("e", 1), ("a", 2)]


def test_correlation_skips_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "x double, y double")
    row = pearson_correlation(df, "x", "y").first()
    assert row.correlation == pytest.approx(1.0) and row.pairs == 3
    matrix = {(r.row_variable, r.column_variable): r.correlation
              for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert matrix["x", "x"] == 1.0 and matrix["x", "y"] == pytest.approx(1.0)
    assert matrix["x", "y"] == matrix["y", "x"]


def test_correlation_of_a_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert pearson_correlation(df, "x", "y").first().correlation is None
    matrix = {(r.row_variable, r.column_variable): r.correlation
              for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert matrix["y", "y"] is None and matrix["x", "y"] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert pearson_correlation(single, "x", "y").first().correlation is None


def test_no_python_evaluation_or_cross_join_in_report_plans(spark, sf0001):
    from grossnet.plans import categories
    for df in [categories.category_margins(spark, sf0001),
               categories.revenue_by_category(spark, sf0001)]:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
        assert "EvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_update_from_join_keeps_every_row_once(spark):
    from pyspark.sql import functions as F
    from grossnet.operators.pnl import update_from_join
    sales = spark.createDataFrame([("P1", 2, 1.0), ("P1", 2, 1.0), ("P2", 3, 1.0), (None, 4, 1.0)], "p string, q int, amount double")
    price = spark.createDataFrame([("P1", 10.0, None), ("P1", 10.0, 0.5), ("P1", 9.0, 0.9), ("P1", None, 1.0), (None, 5.0, 1.0)],
                                  "p string, price double, rate double")
    rows = update_from_join(sales, price, ["p"], ["price", "rate"], "amount", F.col("q") * F.col("price") * F.col("rate"))
    assert sorted(map(tuple, rows.collect()), key=str) == [("P1", 2, 10.0), ("P1", 2, 10.0), ("P2", 3, None), (None, 4, None)]


def test_rank_in_groups_equals_a_window_rank(spark):
    from pyspark.sql import Window, functions as F
    from grossnet.operators.ranking import rank_in_groups
    rows = [(g, f"v{i:03d}", (i * 7) % 5) for g in ["a", "b", "c"] for i in range(60 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, value string, n int")
    order = [F.col("n").desc(), F.col("value").asc()]
    got = rank_in_groups(df, ["g"], order, "r", partitions=5)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "value", "r").collect())) == \
        sorted(map(tuple, want.select("g", "value", "r").collect()))


def test_integer_text_rule(spark):
    from grossnet.functions.codes import is_integer_text
    # texts made up for the test
    values = ["12", "-12", "-", "", "1-2", "+5", "5.0", "--3", "007", "a1", "1 2"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(is_integer_text(df.t)).collect()]
    assert got == [True, True, False, False, False, False, False, False, True, False, False]


def test_ordered_concat_sorts_by_code_point_and_skips_nulls(spark):
    from grossnet.operators.grouping import ordered_concat
    # rows made up for the test
    df = spark.createDataFrame([("a", "x", "b"), ("a", "x", "B"), ("a", "x", "b"), ("a", None, "c"),
                                ("a", "y", None), ("z", "x", "é")], "k1 string, k2 string, v string")
    got = sorted(map(tuple, ordered_concat(df, ["k1", "k2"], "v").collect()))
    assert got == [("a", "x", "B,b", 2), ("z", "x", "é", 1)]


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from grossnet.plans import categories
    from tests.oracle import _close
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ["1", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            pnl = sorted(map(tuple, categories.category_pnl(spark, sf0001).collect()))
            top = sorted(map(tuple, categories.top_categories_by_revenue(spark, sf0001).collect()))
            results.append((pnl, top))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (pnl_a, top_a), (pnl_b, top_b) = results
    assert top_a == top_b
    assert len(pnl_a) == len(pnl_b)
    assert all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(pnl_a, pnl_b))


def test_shares_total_100_and_halves_cover_dated_rows(spark, data_dir):
    from grossnet.plans import categories, profiling
    from grossnet.sources.tables import read_table
    for folder in ["sf0.01", "odd"]:
        root = f"{data_dir}/{folder}"
        totals = {}
        for r in categories.profit_share(spark, root).collect():
            totals[r.fiscal_year] = totals.get(r.fiscal_year, 0.0) + (r.net_profit_percentage or 0.0)
        assert all(abs(v - 100.0) < 1e-6 for v in totals.values())
        halves = {r.half: r.rows for r in profiling.split_counts(spark, root).collect()}
        dated = read_table(spark, root, "post_invoice_deductions").where("date is not null").count()
        assert halves["18_20"] + halves["21_22"] == dated


def test_one_year_report_skips_other_years_in_both_facts(spark, sf0001, capsys):
    from grossnet.plans.categories import year_profit_by_category

    year_profit_by_category(spark, sf0001, 2021).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    bounded = [s for s in scans if "GreaterThanOrEqual(date,2020-09-01)" in s and "LessThan(date,2021-09-01)" in s]
    assert len(bounded) == 2
