"""Declared schemas of the ten input tables, as stored and as cleaned.

The raw schemas are what the loading jobs receive; reading with them (instead
of inferring) keeps types stable across files and lets a bad file fail fast.
The cleaned types narrow years and quantities to smallint, customer codes to
int and money to double.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(15, 10)

# The seven descriptive columns both monthly facts carry as captured at sale time.
DESCRIPTIVE_COLUMNS = ["product", "customer_name", "division", "category",
                       "market", "platform", "channel"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _struct(
        ("customer_code", T.LongType()), ("customer", T.StringType()),
        ("market", T.StringType()), ("platform", T.StringType()),
        ("channel", T.StringType())),
    "dim_market": _struct(
        ("market", T.StringType()), ("sub_zone", T.StringType()),
        ("region", T.StringType())),
    "dim_product": _struct(
        ("product_code", T.StringType()), ("division", T.StringType()),
        ("segment", T.StringType()), ("category", T.StringType()),
        ("product", T.StringType()), ("variant", T.StringType())),
    "fact_sales_monthly": _struct(
        ("date", T.DateType()), ("product_code", T.StringType()),
        ("customer_code", T.LongType()), ("sold_quantity", T.IntegerType()),
        *[(c, T.StringType()) for c in DESCRIPTIVE_COLUMNS],
        ("ingested_at", T.TimestampType())),
    "fact_forecast_monthly": _struct(
        ("date", T.DateType()), ("product_code", T.StringType()),
        ("customer_code", T.LongType()), ("forecast_quantity", T.IntegerType()),
        *[(c, T.StringType()) for c in DESCRIPTIVE_COLUMNS]),
    "gross_price": _struct(
        ("product_code", T.StringType()), ("fiscal_year", T.IntegerType()),
        ("gross_price", RATE)),
    "manufacturing_cost": _struct(
        ("product_code", T.StringType()), ("cost_year", T.IntegerType()),
        ("manufacturing_cost", RATE)),
    "freight_cost": _struct(
        ("market", T.StringType()), ("fiscal_year", T.IntegerType()),
        ("freight_pct", RATE), ("other_cost_pct", RATE)),
    "pre_invoice_deductions": _struct(
        ("customer_code", T.StringType()), ("fiscal_year", T.IntegerType()),
        ("pre_invoice_discount_pct", RATE)),
    "post_invoice_deductions": _struct(
        ("customer_code", T.StringType()), ("product_code", T.StringType()),
        ("date", T.DateType()), ("discounts_pct", RATE),
        ("other_deductions_pct", RATE)),
}

TABLE_NAMES: list[str] = list(RAW_SCHEMAS)

RATE_TABLES = ["freight_cost", "gross_price", "manufacturing_cost",
               "pre_invoice_deductions", "post_invoice_deductions"]

# Cleaned (narrowed) type of every column whose type changes; other columns keep
# their stored type.
CLEAN_TYPES: dict[str, dict[str, T.DataType]] = {
    "dim_customer": {"customer_code": T.IntegerType()},
    "fact_sales_monthly": {"customer_code": T.IntegerType(),
                           "sold_quantity": T.ShortType()},
    "fact_forecast_monthly": {"customer_code": T.IntegerType(),
                              "forecast_quantity": T.ShortType()},
    "gross_price": {"fiscal_year": T.ShortType(), "gross_price": T.DoubleType()},
    "manufacturing_cost": {"cost_year": T.ShortType(),
                           "manufacturing_cost": T.DoubleType()},
    "freight_cost": {"fiscal_year": T.ShortType(), "freight_pct": T.DoubleType(),
                     "other_cost_pct": T.DoubleType()},
    "pre_invoice_deductions": {"customer_code": T.IntegerType(),
                               "fiscal_year": T.ShortType(),
                               "pre_invoice_discount_pct": T.DoubleType()},
    "post_invoice_deductions": {"customer_code": T.IntegerType(),
                                "discounts_pct": T.DoubleType(),
                                "other_deductions_pct": T.DoubleType()},
}

# Intended (never enforced) keys, used to find repeated key values.
TABLE_KEYS: dict[str, list[str]] = {
    "dim_customer": ["customer_code"],
    "dim_market": ["market"],
    "dim_product": ["product_code"],
    "gross_price": ["product_code", "fiscal_year"],
    "manufacturing_cost": ["product_code", "cost_year"],
    "freight_cost": ["market", "fiscal_year"],
    "pre_invoice_deductions": ["customer_code", "fiscal_year"],
    "post_invoice_deductions": ["customer_code", "product_code", "date"],
    "fact_sales_monthly": ["customer_code", "product_code", "date"],
    "fact_forecast_monthly": ["customer_code", "product_code", "date"],
}
