"""Profiling of the input tables: schemas, cardinalities, value frequencies,
ranges, sizes, repeated keys, year distribution and a preview.

Each job reads every table it profiles whole; per-table results are stacked
with ``unionByName`` so one job covers the whole table set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.functions.fiscal import fiscal_date
from grossnet.functions.codes import trim_space
from grossnet.operators.joins import spread_left_join
from grossnet.operators.ranking import rank_in_groups
from grossnet.sources.schemas import DESCRIPTIVE_COLUMNS, TABLE_KEYS, TABLE_NAMES
from grossnet.sources.tables import TableSet, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with the schema its files carry (for schema reports)."""
    return spark.read.parquet(table_path(root, name))


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each table's columns with 1-based position and stored type name."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name in TABLE_NAMES
            for i, f in enumerate(_stored(spark, root, name).schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def all_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct column names across the table set and how many tables use each."""
    return (describe_tables(spark, root)
            .groupBy("column_name")
            .agg(F.count_distinct("table_name").cast("int").alias("tables")))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-null values of every column of every table."""
    t = TableSet(spark, root)
    frames = []
    for name in TABLE_NAMES:
        df = t[name]
        wide = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns])
        frames.append(wide.unpivot([], df.columns, "column_name", "distinct_values")
                      .select(F.lit(name).alias("table_name"), "column_name",
                              F.col("distinct_values").cast("bigint")))
    return _union(frames)


FACTS = ["fact_sales_monthly", "fact_forecast_monthly"]


def approx_distinct_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values for every column of
    the two monthly facts: one pass, a fixed-size sketch per column.

    Values are stacked as (column_name, value as text) and sketched per column
    name, so Spark builds one sketch layout instead of one per column; each map
    task ships only its fixed-size partial sketches.  Text rendering keeps
    distinct values distinct (dates, timestamps and decimals render uniquely).
    """
    t = TableSet(spark, root)
    frames = []
    for name in FACTS:
        df = t[name]
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in df.columns])).alias("_s")).select("_s.*")
        sketched = stacked.groupBy("column_name").agg(
            F.approx_count_distinct("value", rsd).alias("distinct_estimate"))
        # every column gets a row, also when the table is empty
        columns = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
        frames.append(columns.join(sketched, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("double")
            .alias("distinct_estimate")))
    return _union(frames)


VALUE_COUNT_COLUMNS = {
    "dim_customer": None, "dim_market": None, "dim_product": None,
    "fact_sales_monthly": ["product_code", "customer_code"],
    "fact_forecast_monthly": ["product_code", "customer_code"],
}


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every value of the categorical columns, most frequent first.

    Values are counted per (table, column) with a partial aggregation; the
    distinct values are then ranked without gathering a column in one task.
    """
    t = TableSet(spark, root)
    frames = []
    for name, cols in VALUE_COUNT_COLUMNS.items():
        df = t[name]
        cols = cols or [f.name for f in df.schema.fields
                        if isinstance(f.dataType, T.StringType)]
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("_s")).select("_s.*")
        frames.append(stacked.where(F.col("value").isNotNull())
                      .groupBy("column_name", "value").agg(F.count("*").alias("rows"))
                      .withColumn("table_name", F.lit(name)))
    counts = _union(frames)
    ranked = rank_in_groups(counts, ["table_name", "column_name"],
                            [F.col("rows").desc(), F.col("value").asc()], "rank_in_column")
    return ranked.select("table_name", "column_name", "value", "rows", "rank_in_column")


RANGE_TABLES = ["dim_customer", "fact_sales_monthly", "fact_forecast_monthly",
                "gross_price", "manufacturing_cost", "freight_cost",
                "pre_invoice_deductions", "post_invoice_deductions"]
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_RANGED = _INTEGRAL + (T.DecimalType, T.DateType, T.TimestampType)


def column_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of every numeric and date column, and whether both
    fit a smallint, to decide on narrowing casts."""
    t = TableSet(spark, root)
    frames = []
    for name in RANGE_TABLES:
        df = t[name]
        fields = [f for f in df.schema.fields if isinstance(f.dataType, _RANGED)]
        aggs = []
        for f in fields:
            aggs += [F.min(f.name).cast("string").alias(f"{f.name}__min"),
                     F.max(f.name).cast("string").alias(f"{f.name}__max")]
            if isinstance(f.dataType, _INTEGRAL):
                fits = (F.min(f.name) >= -32768) & (F.max(f.name) <= 32767)
                aggs.append(F.coalesce(fits, F.lit(False)).alias(f"{f.name}__fits"))
            else:
                aggs.append(F.lit(False).alias(f"{f.name}__fits"))
        wide = df.agg(*aggs)
        pairs = ", ".join(f"'{f.name}', `{f.name}__min`, `{f.name}__max`, `{f.name}__fits`"
                          for f in fields)
        frames.append(wide.select(F.lit(name).alias("table_name"), F.expr(
            f"stack({len(fields)}, {pairs}) as (column_name, min_value, max_value, fits_smallint)")))
    return _union(frames)


_WIDTHS = {T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.LongType: 8,
           T.DoubleType: 8, T.TimestampType: 8, T.BooleanType: 1, T.DecimalType: 8,
           T.ByteType: 1, T.FloatType: 4}


def column_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Logical bytes per column: UTF-8 bytes of text, count x width otherwise."""
    t = TableSet(spark, root)
    frames = []
    for name in TABLE_NAMES:
        df = t[name]
        aggs = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StringType):
                size = F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0))
            else:
                size = F.count(f.name) * F.lit(_WIDTHS[type(f.dataType)])
            aggs.append(size.cast("bigint").alias(f.name))
        frames.append(df.agg(*aggs).unpivot([], df.columns, "column_name", "bytes")
                      .select(F.lit(name).alias("table_name"), "column_name", "bytes"))
    return _union(frames)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more rows of a table meant to have a unique key."""
    t = TableSet(spark, root)
    frames = []
    for name, keys in TABLE_KEYS.items():
        df = t[name].where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        frames.append(df.groupBy(*keys).agg(F.count("*").alias("rows"))
                      .where(F.col("rows") > 1)
                      .select(F.lit(name).alias("table_name"), key_value.alias("key_value"),
                              "rows"))
    return _union(frames)


def rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Post-invoice deduction rows per calendar year of date."""
    post = TableSet(spark, root)["post_invoice_deductions"]
    return (post.where(F.col("date").isNotNull())
            .groupBy(F.year("date").alias("year")).agg(F.count("*").alias("rows")))


def split_counts(spark: SparkSession, root: str, cutoff: int = 2020) -> DataFrame:
    """Rows on each side of a calendar-year cutoff, counted in one pass."""
    post = TableSet(spark, root)["post_invoice_deductions"]
    y = F.year("date")
    both = post.agg(F.count_if(y <= cutoff).alias("early"), F.count_if(y > cutoff).alias("late"))
    return both.select(F.expr("stack(2, '18_20', early, '21_22', late) as (half, rows)"))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n sales rows in a stated total order, with their position."""
    fact = TableSet(spark, root)["fact_sales_monthly"]
    first = ["date", "product_code", "customer_code", "ingested_at", "sold_quantity"]
    order = [F.col("date").desc_nulls_last()] + \
        [F.col(c).asc_nulls_last() for c in first[1:]] + \
        [F.col(c).asc_nulls_last() for c in fact.columns if c not in first]
    top = fact.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      *fact.columns)


def fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales months with month number, fiscal date and fiscal year."""
    dates = (TableSet(spark, root)["fact_sales_monthly"].select("date")
             .where(F.col("date").isNotNull()).distinct())
    fd = fiscal_date("date")
    return dates.select("date", F.month("date").alias("month_number"),
                        fd.alias("fiscal_date"), F.year(fd).alias("fiscal_year"))


_ATTRIBUTE_PAIRS = {
    "dim_product": ("product_code", {"product": "product", "division": "division",
                                     "category": "category"}),
    "dim_customer": ("customer_code", {"customer_name": "customer", "market": "market",
                                       "platform": "platform", "channel": "channel"}),
}


def _normal(col):
    return F.lower(trim_space(col))


def denormalised_attribute_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Disagreements between the descriptive columns of both facts and the
    dimensions, ignoring case and surrounding white space."""
    t = TableSet(spark, root)
    frames = []
    for fact_name in FACTS:
        fact = t[fact_name]
        checked = fact.select("product_code", "customer_code", *DESCRIPTIVE_COLUMNS)
        per_col = []
        for dim_name, (code, pairs) in _ATTRIBUTE_PAIRS.items():
            # one row per code: the set of normalised values of its dimension rows
            dim = t[dim_name].where(F.col(code).isNotNull()).groupBy(code).agg(
                F.lit(True).alias(f"_{dim_name}_hit"),
                *[F.collect_set(_normal(dcol)).alias(f"_{fcol}_set")
                  for fcol, dcol in pairs.items()])
            checked = spread_left_join(checked, dim, [code],
                                       ["product_code", "customer_code", "product"])
            per_col += [(fcol, f"_{dim_name}_hit") for fcol in pairs]
        aggs = [F.count("*").alias("_rows")]
        for fcol, hit in per_col:
            matched = F.col(hit).isNotNull()
            agrees = F.array_contains(F.col(f"_{fcol}_set"), _normal(fcol))
            aggs += [F.count_if(~matched).alias(f"{fcol}__unmatched"),
                     F.count_if(matched & F.col(fcol).isNull()).alias(f"{fcol}__null"),
                     F.count_if(matched & F.col(fcol).isNotNull() & ~agrees)
                     .alias(f"{fcol}__mismatched")]
        wide = checked.agg(*aggs)
        pairs_sql = ", ".join(f"'{c}', `{c}__unmatched`, `{c}__null`, `{c}__mismatched`"
                              for c, _ in per_col)
        frames.append(wide.select(
            F.lit(fact_name).alias("table_name"), F.col("_rows").alias("rows_checked"),
            F.expr(f"stack({len(per_col)}, {pairs_sql}) "
                   "as (column_name, unmatched, fact_null, mismatched)")))
    return _union(frames).select("table_name", "column_name", "rows_checked", "unmatched",
                                 "fact_null", "mismatched")
