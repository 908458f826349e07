"""Restated amounts, estimated rates, published versions and report sets on small tables
worked out by hand.  All tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as R

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grossnet.plans import categories, corrections, costs, drilldown, drivers, estimates, pnl_jobs, report_set
from grossnet.sources import publish
from grossnet.sources.schemas import TABLE_NAMES
from tests.conftest import write_tables

D = dt.date
PRODUCT = dict(product_code="P1", category="Laptop", division="D", segment="S", product="p1")


def sale(date, quantity, product="P1", customer=1, arrived=None):
    return dict(date=date, product_code=product, customer_code=customer, sold_quantity=quantity,
                ingested_at=arrived or dt.datetime(date.year + date.month // 12, date.month % 12 + 1, 3))


def rates(years=(2020, 2021), months=()):
    return {
        "dim_customer": [dict(customer_code=1, customer="One", market="North", platform="Web Shop")],
        "dim_market": [dict(market="North", sub_zone="N", region="R")],
        "dim_product": [PRODUCT],
        "gross_price": [dict(product_code="P1", fiscal_year=y, gross_price=R(10)) for y in years],
        "manufacturing_cost": [dict(product_code="P1", cost_year=y, manufacturing_cost=R(4)) for y in years],
        "pre_invoice_deductions": [dict(customer_code="1", fiscal_year=y, pre_invoice_discount_pct=R("0.1")) for y in years],
        "post_invoice_deductions": [dict(customer_code="1", product_code="P1", date=m, discounts_pct=R("0.1"),
                                         other_deductions_pct=R("0")) for m in months],
        "freight_cost": [dict(market="North", fiscal_year=y, freight_pct=R("0.1"), other_cost_pct=R("0")) for y in years]}


def amounts(df):
    return [(r.gross_sale, r.net_invoice_sale, r.net_sale) for r in df.orderBy("date", "sold_quantity").collect()]


def test_restating_leaves_no_amount_of_an_old_rate(spark, scratch):
    months = [D(2020, 8, 1), D(2020, 9, 1)]
    tables = rates(months=months) | {"fact_sales_monthly": [sale(months[0], 2), sale(months[0], 2), sale(months[1], 3)]}
    tables["gross_price"].append(dict(product_code="P1", fiscal_year=2021, gross_price=R(20)))
    table = f"{scratch}/stored"
    first = amounts(estimates.restate_stored_sales(spark, write_tables(spark, f"{scratch}/a", tables), table))
    assert first == [(20, 18, 16)] * 2 + [(60, 54, 48)]
    assert amounts(estimates.restate_stored_sales(spark, f"{scratch}/a", table)) == first
    changed = tables | {"gross_price": [dict(product_code="P1", fiscal_year=2020, gross_price=R(5))], "pre_invoice_deductions": []}
    again = estimates.restate_stored_sales(spark, write_tables(spark, f"{scratch}/b", changed), table)
    assert amounts(again) == [(10, None, None)] * 2 + [(None, None, None)]


def test_missing_rates_come_from_the_nearest_period(spark, scratch):
    tables = rates(years=(2018, 2021), months=[D(2019, 10, 1)]) | {"fact_sales_monthly": [
        sale(D(2019, 10, 1), 1), sale(D(2020, 10, 1), 2), sale(D(2020, 10, 1), 1, product="P2"), sale(D(2017, 8, 1), 1)]}
    tables["dim_product"] = [PRODUCT, PRODUCT | dict(product_code="P2", product="p2")]
    tables["gross_price"] = [dict(product_code="P1", fiscal_year=y, gross_price=R(p)) for y, p in ((2018, 10), (2021, 30), (2021, 50))]
    root = write_tables(spark, f"{scratch}/t", tables)
    got = {r.fiscal_year: (r.net_profit, r.estimated_net_profit, r.estimated_rows, r.unresolved_rows)
           for r in estimates.missing_rate_estimates(spark, root).collect()}
    # a unit at 10 earns 10 * (0.9 - 0.1 - 0.1) - 4 = 3
    assert got[2020] == (0, pytest.approx(3), 1, 0)                       # 2018, not the nearer but later 2021
    assert got[2017] == (0, pytest.approx(3), 1, 0)                       # nothing earlier: the nearest later year
    assert got[2021] == (0, pytest.approx(2 * 17 + 2 * 31), 2, 1)         # repeated prices; P2 has no rates at all
    own = sum(r.net_profit or 0 for r in pnl_jobs.sales_pnl(spark, root).collect())
    assert own == sum(v[0] for v in got.values())


def test_drilldown_tells_missing_attributes_from_subtotals(spark, scratch):
    month = D(2020, 9, 1)
    tables = rates(months=[month]) | {"fact_sales_monthly": [sale(month, 1), sale(month, 2), sale(month, 1, customer=7), sale(month, 1, "P9")]}
    rows = drilldown.pnl_drilldown(spark, write_tables(spark, f"{scratch}/t", tables)).collect()
    at = {(r.market_level, r.product_level, r.region, r.category): r for r in rows}
    assert at["all", "all", None, None].gross_sales == 40 and at["all", "all", None, None].customers == 2
    assert at["region", "category", "R", "Laptop"].gross_sales == 30 and at["region", "category", None, "Laptop"].customers == 1
    assert at["region", "category", "R", None].gross_sales == 0
    for m in ("all", "region", "sub_zone", "market"):
        for p in ("all", "division", "segment", "category"):
            assert sum(r.gross_sales for r in rows if (r.market_level, r.product_level) == (m, p)) == 40


def test_scorecard_versions_show_late_sales(spark, scratch):
    aug, sep = D(2020, 8, 1), D(2020, 9, 1)
    edge = dt.datetime(2020, 10, 1)             # 30 days after August closed, to the instant
    tables = rates(months=[aug, sep]) | {"fact_sales_monthly": [
        sale(aug, 1), sale(aug, 2, arrived=edge), sale(aug, 4, arrived=edge + dt.timedelta(microseconds=1)), sale(sep, 8),
        sale(aug, 16, arrived=dt.datetime(2021, 3, 20))]}
    root = write_tables(spark, f"{scratch}/t", tables)
    history = drilldown.category_scorecard_history(spark, root).collect()
    got = {(r.version_month, r.fiscal_year): (r.gross_sales, r.late_gross_sales) for r in history}
    feb = D(2021, 2, 1)
    assert got == {(aug, 2020): (30, 0), (sep, 2020): (70, 40), (sep, 2021): (80, 0), (feb, 2020): (230, 160), (feb, 2021): (80, 0)}
    final = {(r.category, r.fiscal_year): r.asDict() for r in categories.category_scorecard(spark, root).collect()}
    for r in history:
        if r.version_month == feb:
            assert {k: v for k, v in r.asDict().items() if k in final["Laptop", 2020]} == pytest.approx(final[r.category, r.fiscal_year])


def test_change_drivers_add_up(spark, scratch):
    months = [D(2019, 10, 1), D(2020, 10, 1)]
    tables = rates() | {"fact_sales_monthly": [sale(months[0], 4), sale(months[1], 6), sale(months[0], 5, "P2"), sale(months[1], 7, "P3")]}
    tables["dim_product"] = [PRODUCT | dict(product_code=p) for p in ("P1", "P2", "P3")]
    tables["gross_price"] = [dict(product_code=p, fiscal_year=y, gross_price=R(v)) for p, y, v in (
        ("P1", 2020, 10), ("P1", 2021, 12), ("P2", 2020, 1), ("P3", 2021, 2))]
    row, = drivers.sales_change_drivers(spark, write_tables(spark, f"{scratch}/t", tables)).collect()
    assert tuple(row) == ("Laptop", months[1], 86, 45, 20, 12, 9)


def test_cost_change_response_of_a_single_pair(spark, scratch):
    months = [D(2018 + m // 12, m % 12 + 1, 1) for m in range(8, 32)] + [D(2020, 9, 1)]
    tables = rates(years=(2019, 2020, 2021), months=months) | {"fact_sales_monthly": [sale(m, 1) for m in months]}
    tables["manufacturing_cost"] = [dict(product_code="P1", cost_year=y, manufacturing_cost=R(c)) for y, c in ((2019, 4), (2020, 5), (2021, 1))]
    row, = drivers.cost_change_response(spark, write_tables(spark, f"{scratch}/t", tables)).collect()
    assert (row.category, row.pairs, row.sales_correlation, row.margin_correlation) == ("Laptop", 1, None, None)
    assert row.sales_change_cost_up == pytest.approx(0) and row.sales_change_cost_down is row.margin_change_cost_down is None
    assert row.margin_change_cost_up == pytest.approx(-100 / 8)          # one unit more cost of 8 net sales


def test_report_set_is_published_whole_and_resumes(spark, sf0001, scratch, monkeypatch):
    target, run = f"{scratch}/reports", f"{scratch}/run"
    rows = {tuple(r) for r in report_set.analysis_report_set(spark, sf0001, target).collect()}
    for job in (categories.top_categories_by_revenue, costs.top_unit_costs, categories.category_margins, categories.cost_profit_correlation):
        expected = {tuple(r) for r in report_set.long_form(job.__name__, job(spark, sf0001)).collect()}
        assert {r[:4] for r in rows if r[0] == job.__name__} == {r[:4] for r in expected}
        assert sum(r[4] or 0 for r in rows if r[0] == job.__name__) == pytest.approx(sum(r[4] or 0 for r in expected))

    def stopped(*_):
        raise InterruptedError

    before = publish.current_version(spark, target)
    with monkeypatch.context() as patch:
        patch.setattr(report_set, "reports_of", lambda totals: {"top_unit_costs": totals["unit_cost"], "broken": totals["pnl"].selectExpr(
            "raise_error('made up for the test') as x")})
        with pytest.raises(Exception, match="made up for the test"):
            report_set.analysis_report_set(spark, sf0001, target, run)
    assert publish.current_version(spark, target) == before and len(publish.read_set(spark, target)) == 7
    monkeypatch.setattr(report_set, "report_totals", stopped)            # the run continues from its totals
    again = {tuple(r) for r in report_set.analysis_report_set(spark, "/nowhere", target, run).collect()}
    assert {r[:4] for r in again} == {r[:4] for r in rows} and publish.current_version(spark, target) != before


def test_corrections_equal_scorecards_of_corrected_tables(spark, odd, scratch):
    """Each step is repeated on copies of the tables and reported by the scorecard."""
    from grossnet.functions import parse_int_code
    got = {(r.category, r.fiscal_year, r.measure): r for r in corrections.pnl_corrections(spark, odd, f"{scratch}/pnl").collect()}
    t = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in TABLE_NAMES}

    def scorecard(name):
        for n, df in t.items():
            df.write.parquet(f"{scratch}/{name}/{n}.parquet")
        return {(r.category, r.fiscal_year, m): r[m] for r in categories.category_scorecard(spark, f"{scratch}/{name}").collect()
                for m in corrections.MEASURES}

    def first(df, keys, order):
        return df.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where("_n = 1").drop("_n")
    sale_key = ["date", "product_code", "customer_code"]
    fact = t["fact_sales_monthly"].dropDuplicates([*sale_key, "sold_quantity", "ingested_at"])
    t["fact_sales_monthly"] = fact
    once = scorecard("once")
    full = fact.dropna(subset=sale_key)
    t["fact_sales_monthly"] = first(full, sale_key, [F.desc("ingested_at"), F.desc_nulls_last("sold_quantity")]).unionByName(
        fact.where("date is null or product_code is null or customer_code is null"))
    current = scorecard("current")
    for name, keys, values in (("gross_price", ["product_code", "fiscal_year"], ["gross_price"]),
                               ("manufacturing_cost", ["product_code", "cost_year"], ["manufacturing_cost"]),
                               ("freight_cost", ["market", "fiscal_year"], ["freight_pct", "other_cost_pct"]),
                               ("pre_invoice_deductions", ["code", "fiscal_year"], ["pre_invoice_discount_pct"]),
                               ("post_invoice_deductions", ["code", "product_code", "date"], ["discounts_pct", "other_deductions_pct"])):
        df = t[name].withColumn("code", parse_int_code("customer_code", "bigint")) if "code" in keys else t[name]
        t[name] = first(df, keys, [F.desc_nulls_last(v) for v in values]).select(t[name].columns)
    t["dim_customer"], t["dim_product"] = first(t["dim_customer"], ["customer_code"], ["market"]), first(t["dim_product"], ["product_code"], ["category"])
    corrected = scorecard("corrected")
    reported = {(r.category, r.fiscal_year, m): r[m] for r in categories.category_scorecard(spark, odd).collect() for m in corrections.MEASURES}
    assert set(got) == set(reported)
    for key, r in got.items():
        steps = [d.get(key, 0.0) for d in (reported, once, current, corrected)]
        expected = [steps[0], steps[0] - steps[1], steps[1] - steps[2], steps[2] - steps[3], steps[3]]
        assert [r.reported, r.resent_rows, r.replaced_rows, r.repeated_lookups, r.corrected] == pytest.approx(expected, abs=0.011)


def test_outlook_continues_sales_with_the_forecast(spark, scratch):
    months = [D(2020, 9, 1), D(2020, 10, 1), D(2020, 11, 1)]
    forecast = [dict(date=m, product_code="P1", customer_code=1, forecast_quantity=q) for m, q in zip([*months, months[2], D(2021, 9, 1)], (9, 9, 5, 5, 9))]
    tables = rates(years=(2021,), months=months[:1]) | {"fact_sales_monthly": [sale(months[0], 1), sale(months[1], 2), sale(D(2020, 8, 1), 7)],
                                                        "fact_forecast_monthly": forecast}
    rows = estimates.fiscal_year_outlook(spark, write_tables(spark, f"{scratch}/t", tables)).orderBy("month").collect()
    assert [(r.month, r.basis, r.quantity, r.unvalued_rows) for r in rows] == [
        (months[0], "actual", 1, 0), (months[1], "actual", 2, 1), (months[2], "forecast", 5, 0)]
    assert [r.net_profit_to_date for r in rows] == pytest.approx([3, 3, 18])       # a unit earns 3
