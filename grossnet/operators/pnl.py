"""Gross-to-net profit and loss per monthly sales row.

Six left equi-joins attach the rates a sales row needs:

    gross_price             (product_code, fiscal_year)        -> unit list price
    pre_invoice_deductions  (customer_code, fiscal_year)       -> pre-invoice discount
    post_invoice_deductions (customer_code, product_code, date)-> discounts, other deductions
    manufacturing_cost      (product_code, cost_year=fiscal_year) -> unit cost
    dim_customer            (customer_code)                    -> market
    freight_cost            (market, fiscal_year)              -> freight, other cost

A missed lookup keeps the sales row with null measures; a repeated lookup key
multiplies it (plain SQL semantics, null keys never match).

Physical plan: post-invoice deductions have the grain of the sales fact, so
that join is a shuffled sort-merge join and is done first, while the sales rows
are still narrow.  Rates per customer or product and year grow with the business
and are joined by sorting as well, so that they never pass through the driver;
price and unit cost share one shuffle.  Customers' markets and freight are left to
Spark, which broadcasts them when they are small.  AQE's skew handling splits the partitions of the key
account that holds a large share of sales rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.functions.codes import parse_int_code
from grossnet.functions.fiscal import fiscal_year
from grossnet.functions.numeric import percent_of
from grossnet.operators.joins import (DEFAULT_BUCKETS, SALT, add_salt, never_broadcast, salted_left_join,
                                      spread_left_join)

SALE_KEY = ["date", "product_code", "customer_code"]

# lookups with a row per product or customer and year
GROWING = ["price", "unit_cost", "pre_invoice"]

PNL_COLUMNS = ["date", "fiscal_year", "product_code", "customer_code",
               "sold_quantity", "gross_sales", "net_invoice_sales", "net_sales",
               "cost_of_goods", "gross_margin_pct", "net_profit"]


def with_fiscal_year(df: DataFrame, date_col: str = "date",
                     name: str = "fiscal_year") -> DataFrame:
    return df.withColumn(name, fiscal_year(date_col))


def sales_rows(fact_sales: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Narrow sales rows with their fiscal year; repeats are kept."""
    cols = ["date", "product_code", "customer_code", "sold_quantity"] + (extra or [])
    return fact_sales.select(*cols).withColumn("fiscal_year", fiscal_year("date"))


# -- lookups: each returns the join key columns named as on the sales side ----

def customer_code_of(df: DataFrame) -> Column:
    """The customer code as bigint: parsed when stored as text, cast otherwise."""
    if dict(df.dtypes)["customer_code"] == "string":
        return parse_int_code("customer_code", "bigint")
    return F.col("customer_code").cast("bigint")


def price_lookup(gross_price: DataFrame) -> DataFrame:
    return gross_price.select(
        "product_code", "fiscal_year",
        F.col("gross_price").cast("double").alias("gross_price"))


def pre_invoice_lookup(pre: DataFrame) -> DataFrame:
    return pre.select(
        customer_code_of(pre).alias("customer_code"),
        "fiscal_year",
        F.col("pre_invoice_discount_pct").cast("double").alias("pre_invoice_discount_pct"))


def post_invoice_lookup(post: DataFrame) -> DataFrame:
    return post.select(
        customer_code_of(post).alias("customer_code"),
        "product_code", "date",
        F.col("discounts_pct").cast("double").alias("discounts_pct"),
        F.col("other_deductions_pct").cast("double").alias("other_deductions_pct"))


def unit_cost_lookup(cost: DataFrame) -> DataFrame:
    return cost.select(
        "product_code", F.col("cost_year").alias("fiscal_year"),
        F.col("manufacturing_cost").cast("double").alias("manufacturing_cost"))


def customer_market_lookup(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_code", "market")


def freight_lookup(freight: DataFrame) -> DataFrame:
    return freight.select(
        "market", "fiscal_year",
        F.col("freight_pct").cast("double").alias("freight_pct"),
        F.col("other_cost_pct").cast("double").alias("other_cost_pct"))


# -- measures -----------------------------------------------------------------

def gross_sales_expr() -> Column:
    return F.col("gross_price") * F.col("sold_quantity").cast("double")


def with_gross_sales(sales: DataFrame, gross_price: DataFrame) -> DataFrame:
    """Left join to the price list; gross_sales = unit price x sold quantity."""
    joined = spread_left_join(sales, never_broadcast(price_lookup(gross_price)), ["product_code", "fiscal_year"],
                              ["customer_code", "date"])
    return joined.withColumn("gross_sales", gross_sales_expr()).drop("gross_price")


def rate_lookups(gross_price: DataFrame, pre: DataFrame, post: DataFrame, cost: DataFrame,
                 dim_customer: DataFrame, freight: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The six lookups by name, each with its join keys, in the order they are joined."""
    return {"post_invoice": (post_invoice_lookup(post), SALE_KEY),
            "price": (price_lookup(gross_price), ["product_code", "fiscal_year"]),
            "unit_cost": (unit_cost_lookup(cost), ["product_code", "fiscal_year"]),
            "pre_invoice": (pre_invoice_lookup(pre), ["customer_code", "fiscal_year"]),
            "customer": (customer_market_lookup(dim_customer), ["customer_code"]),
            "freight": (freight_lookup(freight), ["market", "fiscal_year"])}


def pnl_rows(sales: DataFrame, gross_price: DataFrame, pre: DataFrame,
             post: DataFrame, cost: DataFrame, dim_customer: DataFrame,
             freight: DataFrame, keep: list[str] | None = None,
             buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Sales rows (with fiscal_year) enriched with the full P&L.

    ``keep`` lists extra intermediate columns to retain (e.g. the matched unit
    manufacturing cost or the market).  With ``buckets`` above 1 the per-product,
    per-customer and per-market lookups are salted, so that a key holding a large
    share of the sales rows is split across tasks without adaptive execution; the
    post-invoice join is on the full sale key and needs no salt.
    """
    return pnl_from_lookups(sales, rate_lookups(gross_price, pre, post, cost, dim_customer, freight),
                            keep, buckets)


def pnl_from_lookups(sales: DataFrame, lookups: dict[str, tuple[DataFrame, list[str]]],
                     keep: list[str] | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``pnl_rows`` over lookups as ``rate_lookups`` returns them."""
    lookups = dict(lookups)
    joined = sales.join(never_broadcast(lookups.pop("post_invoice")[0]), SALE_KEY, "left")
    # one salt per sales row, from the whole sale key: it spreads a hot product,
    # customer or market alike.  Price and unit cost share a key and stand side by
    # side, so the second reuses the first one's shuffle
    if buckets > 1:
        joined = add_salt(joined, SALE_KEY, buckets)
    for name, (lookup, keys) in lookups.items():
        if name in GROWING:
            lookup = never_broadcast(lookup)
        joined = salted_left_join(joined, lookup, keys, buckets) if buckets > 1 else joined.join(lookup, keys, "left")
    joined = joined.drop(SALT)
    gross = gross_sales_expr()
    qty = F.col("sold_quantity").cast("double")
    out = (joined
           .withColumn("gross_sales", gross)
           .withColumn("net_invoice_sales",
                       F.col("gross_sales") - F.col("gross_sales") * F.col("pre_invoice_discount_pct"))
           .withColumn("net_sales",
                       F.col("net_invoice_sales")
                       - (F.col("gross_sales") * F.col("discounts_pct")
                          + F.col("gross_sales") * F.col("other_deductions_pct")))
           .withColumn("cost_of_goods",
                       qty * F.col("manufacturing_cost")
                       + F.col("gross_sales") * F.col("freight_pct")
                       + F.col("gross_sales") * F.col("other_cost_pct"))
           .withColumn("net_profit", F.col("net_sales") - F.col("cost_of_goods"))
           .withColumn("gross_margin_pct", percent_of("net_profit", "net_sales")))
    passthrough = [c for c in sales.columns if c not in PNL_COLUMNS]
    return out.select(*PNL_COLUMNS, *passthrough, *(keep or []))


def sales_pnl(fact_sales: DataFrame, gross_price: DataFrame, pre: DataFrame,
              post: DataFrame, cost: DataFrame, dim_customer: DataFrame,
              freight: DataFrame, extra: list[str] | None = None,
              keep: list[str] | None = None) -> DataFrame:
    """The enriched sales fact: one row per sales row and matching lookup rows."""
    return pnl_rows(sales_rows(fact_sales, extra), gross_price, pre, post, cost,
                    dim_customer, freight, keep)


AMOUNTS = ["gross_sale", "net_invoice_sale", "net_sale"]


def decimal_amounts() -> dict[str, Column]:
    """The three stored amounts of a sales row in exact decimals, each from the ones before it."""
    money = "decimal(20,10)"
    gross, net_invoice = F.col("gross_sale"), F.col("net_invoice_sale")
    return {
        "gross_sale": F.round(F.col("sold_quantity").cast("decimal(10,0)") * F.col("gross_price"), 10).cast(money),
        "net_invoice_sale": F.round(gross - gross * F.col("pre_invoice_discount_pct"), 10).cast(money),
        "net_sale": F.round(net_invoice - (gross * F.col("discounts_pct") + gross * F.col("other_deductions_pct")), 10)
        .cast(money)}


def sales_pnl_decimal(fact_sales: DataFrame, gross_price: DataFrame,
                      pre: DataFrame, post: DataFrame) -> DataFrame:
    """Fixed-point gross, net invoice and net sale per sales row.

    Products are exact decimals; each of the three results is rounded half away
    from zero to ten places before the next step uses it, and stored as
    decimal(20,10) (decimal(15,10) cannot hold amounts of 100,000 or more).
    """
    price = gross_price.select("product_code", "fiscal_year", "gross_price")
    pre_l = pre.select(customer_code_of(pre).alias("customer_code"),
                       "fiscal_year", "pre_invoice_discount_pct")
    post_l = post.select(customer_code_of(post).alias("customer_code"),
                         "product_code", "date", "discounts_pct", "other_deductions_pct")
    rows = (sales_rows(fact_sales)
            .join(never_broadcast(post_l), SALE_KEY, "left")
            .join(never_broadcast(price), ["product_code", "fiscal_year"], "left")
            .join(never_broadcast(pre_l), ["customer_code", "fiscal_year"], "left"))
    for name, amount in decimal_amounts().items():
        rows = rows.withColumn(name, amount)
    return rows.select("date", "fiscal_year", "product_code", "customer_code",
                       "sold_quantity", "gross_sale", "net_invoice_sale", "net_sale")


def best_rows(lookup: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per complete key: the one with the highest ``values``, the first deciding
    before the next and null being lowest.

    Keys seldom repeat, so the rows are dealt out by key first: a maximum per input file
    would sort every file in memory and drop next to nothing."""
    return (lookup.select(*keys, *values).dropna(subset=keys).repartition(*keys).groupBy(*keys)
            .agg(F.max(F.struct(*values)).alias("_best")).select(*keys, "_best.*"))


def update_from_join(df: DataFrame, lookup: DataFrame, keys: list[str], values: list[str],
                     column: str, amount: Column) -> DataFrame:
    """Overwrite ``column`` by ``amount``, computed from the row and its lookup ``values``.

    Every row stays exactly one row: of repeated lookup keys the best row applies
    (see ``best_rows``).  Rows without a match get null, whatever was stored before.
    The result is a new DataFrame to be written as a new table version.
    """
    joined = spread_left_join(df, never_broadcast(best_rows(lookup, keys, values)), keys, SALE_KEY)
    columns = df.columns + ([column] if column not in df.columns else [])
    return joined.withColumn(column, amount).select(*columns)


def restate_amounts(sales: DataFrame, gross_price: DataFrame, pre: DataFrame, post: DataFrame) -> DataFrame:
    """Overwrite the three amounts of stored sales rows from the current rates, in order,
    each from the amounts just stored.  ``sales`` may lack the amounts."""
    rows = sales.withColumn("fiscal_year", fiscal_year("date"))
    amounts = decimal_amounts()
    rows = update_from_join(rows, gross_price, ["product_code", "fiscal_year"], ["gross_price"],
                            "gross_sale", amounts["gross_sale"])
    rows = update_from_join(rows, pre.withColumn("customer_code", customer_code_of(pre)), ["customer_code", "fiscal_year"],
                            ["pre_invoice_discount_pct"], "net_invoice_sale", amounts["net_invoice_sale"])
    return update_from_join(rows, post.withColumn("customer_code", customer_code_of(post)), SALE_KEY,
                            ["discounts_pct", "other_deductions_pct"], "net_sale", amounts["net_sale"])
