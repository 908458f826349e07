"""Hand-worked P&L and category reports on a five-row sales table covering the
last and first fiscal month, a zero denominator, a missed deduction and an
unknown product."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from grossnet.plans import categories, pnl_jobs
from tests.conftest import write_tables

D = dt.date
R = Decimal


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pnl-fixture"))
    # customers, products and rates made up for the test; " 1" and "N/A" are deliberately dirty codes
    return write_tables(spark, path, {
        "dim_customer": [dict(customer_code=1, customer="One", market="North", platform="Web Shop"),
                         dict(customer_code=2, customer="Two", market="South", platform="Web Shop")],
        "dim_product": [dict(product_code="P1", category="Laptop", division="D", segment="S", product="p1"),
                        dict(product_code="P2", category="Mouse", division="D", segment="S", product="p2"),
                        dict(product_code="P3", category="Cable", division="D", segment="S", product="p3")],
        "gross_price": [dict(product_code="P1", fiscal_year=2020, gross_price=R("100")),
                        dict(product_code="P1", fiscal_year=2021, gross_price=R("200")),
                        dict(product_code="P2", fiscal_year=2021, gross_price=R("10"))],
        "manufacturing_cost": [dict(product_code="P1", cost_year=2020, manufacturing_cost=R("30")),
                               dict(product_code="P1", cost_year=2021, manufacturing_cost=R("60")),
                               dict(product_code="P2", cost_year=2021, manufacturing_cost=R("4"))],
        "pre_invoice_deductions": [
            dict(customer_code="1", fiscal_year=2020, pre_invoice_discount_pct=R("0.10")),
            dict(customer_code=" 1", fiscal_year=2021, pre_invoice_discount_pct=R("0.25")),
            dict(customer_code="2", fiscal_year=2021, pre_invoice_discount_pct=R("0.50")),
            dict(customer_code="N/A", fiscal_year=2021, pre_invoice_discount_pct=R("0.90"))],
        "post_invoice_deductions": [
            dict(customer_code="1", product_code="P1", date=D(2020, 8, 1),
                 discounts_pct=R("0.20"), other_deductions_pct=R("0.05")),
            dict(customer_code="1", product_code="P1", date=D(2020, 9, 1),
                 discounts_pct=R("0.125"), other_deductions_pct=R("0.125")),
            dict(customer_code="2", product_code="P2", date=D(2020, 9, 1),
                 discounts_pct=R("0.25"), other_deductions_pct=R("0.25"))],
        "freight_cost": [dict(market="North", fiscal_year=2020, freight_pct=R("0.03"), other_cost_pct=R("0.01")),
                         dict(market="North", fiscal_year=2021, freight_pct=R("0.03"), other_cost_pct=R("0.01")),
                         dict(market="South", fiscal_year=2021, freight_pct=R("0.05"), other_cost_pct=R("0.05"))],
        "fact_sales_monthly": [
            dict(date=D(2020, 8, 1), product_code="P1", customer_code=1, sold_quantity=10),
            dict(date=D(2020, 9, 1), product_code="P1", customer_code=1, sold_quantity=5),
            dict(date=D(2020, 9, 1), product_code="P2", customer_code=2, sold_quantity=8),
            dict(date=D(2020, 10, 1), product_code="P1", customer_code=1, sold_quantity=1),
            dict(date=D(2020, 10, 1), product_code="P9", customer_code=1, sold_quantity=3)],
    })


def _approx(row, expected):
    for got, want in zip(row, expected):
        if want is None or got is None:
            assert got == want
        elif isinstance(want, float):
            assert got == pytest.approx(want, rel=1e-6, abs=1e-9)
        else:
            assert got == want


def test_sales_pnl_rows(spark, root):
    rows = sorted(pnl_jobs.sales_pnl(spark, root).collect(),
                  key=lambda r: (r.date, r.product_code))
    expected = [
        (D(2020, 8, 1), 2020, "P1", 1, 10, 1000.0, 900.0, 650.0, 340.0, 47.692307, 310.0),
        (D(2020, 9, 1), 2021, "P1", 1, 5, 1000.0, 750.0, 500.0, 340.0, 32.0, 160.0),
        (D(2020, 9, 1), 2021, "P2", 2, 8, 80.0, 40.0, 0.0, 40.0, None, -40.0),
        (D(2020, 10, 1), 2021, "P1", 1, 1, 200.0, 150.0, None, 68.0, None, None),
        (D(2020, 10, 1), 2021, "P9", 1, 3, None, None, None, None, None, None),
    ]
    assert len(rows) == len(expected)
    for row, want in zip(rows, expected):
        _approx(tuple(row), want)


def test_category_pnl_and_margins(spark, root):
    rows = {(r.category, r.fiscal_year): r for r in categories.category_margins(spark, root).collect()}
    assert set(rows) == {("Laptop", 2020), ("Laptop", 2021), ("Mouse", 2021)}
    laptop20, laptop21, mouse = rows["Laptop", 2020], rows["Laptop", 2021], rows["Mouse", 2021]
    _approx([x * 1e6 for x in laptop21[2:7]], [120.0, 408.0, 1200.0, 500.0, 160.0])
    _approx(laptop20[7:], [97.0, 66.0, 31.0, 47.692307])
    _approx(laptop21[7:], [90.0, 66.0, 13.333333, 32.0])
    _approx(mouse[7:], [95.0, 50.0, -50.0, 0.0])


def test_profit_share(spark, root):
    shares = {(r.category, r.fiscal_year): r.net_profit_percentage
              for r in categories.profit_share(spark, root).collect()}
    assert shares["Laptop", 2020] == pytest.approx(100.0)
    assert shares["Laptop", 2021] == pytest.approx(133.333333)
    assert shares["Mouse", 2021] == pytest.approx(-33.333333)


def test_rankings_show_unsold_categories_and_ties(spark, root):
    revenue = sorted((r.fiscal_year, r.rank, r.category, r.gross_sales_millions)
                     for r in categories.top_categories_by_revenue(spark, root).collect())
    assert revenue == [(2020, 1, "Laptop", 0.001), (2020, 2, "Cable", 0.0), (2020, 2, "Mouse", 0.0),
                       (2021, 1, "Laptop", 0.0012), (2021, 2, "Mouse", 0.0001),
                       (2021, 3, "Cable", 0.0)]
    profit = sorted((r.fiscal_year, r.rank, r.category, r.net_profit_millions)
                    for r in categories.top_categories_by_profit(spark, root).collect())
    assert profit == [(2020, 1, "Laptop", 0.0003), (2020, 2, "Cable", 0.0), (2020, 2, "Mouse", 0.0),
                      (2021, 1, "Laptop", 0.0002), (2021, 2, "Cable", 0.0), (2021, 2, "Mouse", 0.0)]
    # a rounded negative zero is reported as zero
    assert all(str(r[3]) != "-0.0" for r in profit)


def test_missed_and_multiplied_lookups(spark, root):
    missed = {(r.lookup, r.fiscal_year): r.missed_rows
              for r in pnl_jobs.missed_lookups(spark, root).collect()}
    assert missed["price", 2021] == 1 and missed["post_invoice", 2021] == 2
    assert missed["freight", 2020] == 0 and missed["customer", 2021] == 0
    multiplied = {r.lookup: (r.multiplied_rows, r.extra_rows)
                  for r in pnl_jobs.multiplied_sales_rows(spark, root).collect()}
    assert all(v == (0, 0) for v in multiplied.values())


def test_orphan_deductions_and_waterfall(spark, root):
    assert pnl_jobs.orphan_deductions(spark, root).count() == 0
    walk = {r.fiscal_year: r for r in pnl_jobs.gross_to_net_waterfall(spark, root).collect()}
    assert walk[2021].gross_sales == pytest.approx(1280.0)
    assert walk[2021].pre_invoice_deduction == pytest.approx(340.0)
    assert walk[2021].net_profit == pytest.approx(120.0)


def test_repeated_price_key_doubles_rows_and_is_reported(spark, tmp_path_factory):
    from grossnet.plans import profiling
    path = str(tmp_path_factory.mktemp("repeated-price"))
    # a price list made up for the test, with one product-year listed twice
    write_tables(spark, path, {
        "dim_product": [dict(product_code="P1", category="Laptop", division="D", segment="S",
                             product="p1")],
        "gross_price": [dict(product_code="P1", fiscal_year=2021, gross_price=R("10")),
                        dict(product_code="P1", fiscal_year=2021, gross_price=R("11"))],
        "fact_sales_monthly": [dict(date=D(2020, 10, 1), product_code="P1", customer_code=1,
                                    sold_quantity=2),
                               dict(date=D(2020, 11, 1), product_code="P2", customer_code=1,
                                    sold_quantity=1)],
    })
    rows = pnl_jobs.sales_pnl(spark, path).collect()
    assert sorted(r.gross_sales for r in rows if r.product_code == "P1") == [20.0, 22.0]
    assert len(rows) == 3
    multiplied = {r.lookup: (r.multiplied_rows, r.extra_rows)
                  for r in pnl_jobs.multiplied_sales_rows(spark, path).collect()}
    assert multiplied["price"] == (1, 1)
    repeated = [(r.table_name, r.key_value, r.rows)
                for r in profiling.duplicate_keys(spark, path).collect()]
    assert repeated == [("gross_price", "P1|2021", 2)]
