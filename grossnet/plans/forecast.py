"""Forecast reports and a demand model.

Keys are (date, product_code, customer_code).  Actuals are the current sales
versions; forecasts are the forecast rows with complete keys, identical rows
counted once and quantities summed per key.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.functions.numeric import percent_of
from grossnet.operators.pnl import SALE_KEY
from grossnet.plans.common import materialize, tables, with_category
from grossnet.session import new_run_dir
from grossnet.sources.publish import publish, read_published
from grossnet.plans.versions import current_versions
from grossnet.sources.tables import TableSet


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("date").isNotNull() & F.col("product_code").isNotNull()
                    & F.col("customer_code").isNotNull())


def forecast_per_key(fact_forecast: DataFrame) -> DataFrame:
    rows = _complete(fact_forecast).distinct()
    return rows.groupBy(*SALE_KEY).agg(
        F.coalesce(F.sum("forecast_quantity"), F.lit(0)).cast("bigint").alias("forecast"))


def _last_sales_date(t: TableSet):
    return t["fact_sales_monthly"].agg(F.max("date")).scalar()


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Forecast vs actual units per category and fiscal year: totals, absolute
    error, bias and weighted absolute percentage error."""
    t = tables(spark, root)
    last = _last_sales_date(t)
    actual = current_versions(t["fact_sales_monthly"]).select(
        *SALE_KEY, F.coalesce(F.col("sold_quantity").cast("bigint"), F.lit(0).cast("bigint"))
        .alias("actual"))
    forecast = forecast_per_key(t["fact_forecast_monthly"])
    keys = (actual.join(forecast, SALE_KEY, "full_outer")
            .where(F.col("date") <= last)
            .select(*SALE_KEY, F.coalesce("actual", F.lit(0)).alias("actual"),
                    F.coalesce("forecast", F.lit(0)).alias("forecast")))
    rows = (with_category(keys, t["dim_product"])
            .withColumn("fiscal_year", fiscal_year("date")))
    out = rows.groupBy("category", "fiscal_year").agg(
        F.sum("actual").alias("actual_quantity"), F.sum("forecast").alias("forecast_quantity"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"))
    return out.select(
        "category", "fiscal_year", "actual_quantity", "forecast_quantity", "abs_error",
        (F.col("forecast_quantity") - F.col("actual_quantity")).alias("bias"),
        percent_of(F.col("abs_error").cast("double"),
                   F.col("actual_quantity").cast("double")).alias("wape_pct"))


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year: keys both sold and forecast, sold only, forecast only."""
    t = tables(spark, root)
    last = _last_sales_date(t)
    sold = (_complete(t["fact_sales_monthly"]).select(*SALE_KEY).distinct()
            .withColumn("_s", F.lit(True)))
    fc = (_complete(t["fact_forecast_monthly"]).select(*SALE_KEY).distinct()
          .withColumn("_f", F.lit(True)))
    keys = sold.join(fc, SALE_KEY, "full_outer").where(F.col("date") <= last)
    return keys.groupBy(fiscal_year("date").alias("fiscal_year")).agg(
        F.count_if(F.col("_s").isNotNull() & F.col("_f").isNotNull()).alias("both"),
        F.count_if(F.col("_s").isNotNull() & F.col("_f").isNull()).alias("sales_only"),
        F.count_if(F.col("_s").isNull() & F.col("_f").isNotNull()).alias("forecast_only"))


LOG = logging.getLogger(__name__)

# -- demand model -------------------------------------------------------------------

# Candidate weights of the blend, searched coarse to fine: forecast weight 0 to 1.2
# and trailing-year mean weight 0 to 1 in steps of 0.2, then steps of 0.05 within
# 0.1 of the best pair.
COARSE_FORECAST_WEIGHTS = [round(0.2 * i, 2) for i in range(0, 7)]
COARSE_HISTORY_WEIGHTS = [round(0.2 * i, 2) for i in range(0, 6)]
FINE_OFFSETS = [-0.1, -0.05, 0.0, 0.05, 0.1]


def _features(actual: DataFrame, forecast: DataFrame, start: dt.date) -> DataFrame:
    """Per key of the year starting at ``start``: label, forecast and the key's
    mean monthly units over the twelve months before ``start``."""
    end = _add_months(start, 12)
    history_start = _add_months(start, -12)
    history = (actual.where((F.col("date") >= F.lit(history_start)) & (F.col("date") < F.lit(start)))
               .groupBy("product_code", "customer_code")
               .agg((F.sum(F.coalesce("y", F.lit(0))) / F.lit(12.0)).alias("trailing_mean")))
    target = actual.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    return (target.join(forecast, SALE_KEY, "left")
            .join(history, ["product_code", "customer_code"], "left")
            .select(*SALE_KEY, "y",
                    F.coalesce(F.col("forecast").cast("double"), F.lit(0.0)).alias("f"),
                    F.coalesce("trailing_mean", F.lit(0.0)).alias("m")))


def _add_months(d: dt.date, months: int) -> dt.date:
    idx = d.year * 12 + d.month - 1 + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def _prediction(a, b):
    return F.greatest(F.lit(0.0), F.lit(a) * F.col("f") + F.lit(b) * F.col("m"))


def _best_blend(labelled: DataFrame, combos: list[tuple[float, float]]) -> tuple[float, float]:
    """The candidate with the lowest absolute error: one aggregate column per
    candidate, so a whole search step is a single pass over the rows."""
    errors = labelled.agg(*[F.sum(F.abs(_prediction(a, b) - F.col("y"))).alias(f"e{i}")
                            for i, (a, b) in enumerate(combos)]).first()
    best = min(range(len(combos)), key=lambda i: (errors[f"e{i}"] or 0.0, i))
    return combos[best]


def fit_blend(train: DataFrame) -> tuple[float, float]:
    """Choose the blend weights with the lowest absolute error on ``train``,
    first on a coarse grid, then on a finer one around its best pair."""
    labelled = materialize(train.where(F.col("y").isNotNull()).select("y", "f", "m"))
    a0, b0 = _best_blend(labelled, [(a, b) for a in COARSE_FORECAST_WEIGHTS
                                    for b in COARSE_HISTORY_WEIGHTS])
    fine = [(round(a0 + da, 2), round(b0 + db, 2)) for da in FINE_OFFSETS for db in FINE_OFFSETS
            if a0 + da >= 0 and b0 + db >= 0]
    return _best_blend(labelled, fine)


def _inputs(t: TableSet, holdout_start: dt.date):
    actual = current_versions(t["fact_sales_monthly"]).select(
        *SALE_KEY, F.col("sold_quantity").cast("double").alias("y"))
    training = actual.where(F.col("date") < F.lit(holdout_start))
    return actual, training, forecast_per_key(t["fact_forecast_monthly"])


def _predict(t: TableSet, holdout_start: dt.date) -> DataFrame:
    actual, training, forecast = _inputs(t, holdout_start)
    a, b = fit_blend(_features(training, forecast, _add_months(holdout_start, -12)))
    # keys to predict: every current version dated in the holdout period
    targets = actual.where(F.col("date") >= F.lit(holdout_start)).select(*SALE_KEY)
    history = (training.where(F.col("date") >= F.lit(_add_months(holdout_start, -12)))
               .groupBy("product_code", "customer_code")
               .agg((F.sum(F.coalesce("y", F.lit(0))) / F.lit(12.0)).alias("m")))
    feats = (targets.join(forecast, SALE_KEY, "left")
             .join(history, ["product_code", "customer_code"], "left")
             .select(*SALE_KEY,
                     F.coalesce(F.col("forecast").cast("double"), F.lit(0.0)).alias("f"),
                     F.coalesce("m", F.lit(0.0)).alias("m")))
    return feats.select(*SALE_KEY, _prediction(a, b).alias("predicted_quantity"))


def score_predictions(t: TableSet, predictions: DataFrame) -> DataFrame:
    """WAPE of the predictions and of the same-month-last-year baseline over the
    predicted keys with a known actual."""
    actual = current_versions(t["fact_sales_monthly"]).select(
        *SALE_KEY, F.col("sold_quantity").cast("double").alias("y"))
    last_year = actual.select(F.add_months("date", 12).alias("date"), "product_code",
                              "customer_code", F.col("y").alias("baseline"))
    scored = (predictions.join(actual, SALE_KEY, "inner").where(F.col("y").isNotNull())
              .join(last_year, SALE_KEY, "left"))
    return scored.agg(
        (F.sum(F.abs(F.col("predicted_quantity") - F.col("y"))) / F.sum(F.abs("y")))
        .alias("model_wape"),
        (F.sum(F.abs(F.coalesce("baseline", F.lit(0.0)) - F.col("y"))) / F.sum(F.abs("y")))
        .alias("baseline_wape"))


def demand_forecast_model(spark: SparkSession, root: str,
                          holdout_start: dt.date = dt.date(2021, 1, 1),
                          report_path: str | None = None) -> DataFrame:
    """Predict monthly units per product and customer for the held-out period.

    The model blends the key's forecast with its mean monthly units over the
    previous twelve months; the weights are fitted on the last year before the
    holdout using only sales rows dated before ``holdout_start``.  The model's
    and the baseline's WAPE are published as a one-row report table and logged.
    """
    t = tables(spark, root)
    predictions = materialize(_predict(t, holdout_start))
    report_path = report_path or f"{new_run_dir(spark, 'demand-model')}/scores"
    publish(score_predictions(t, predictions), report_path)
    scores = read_published(spark, report_path).first()
    LOG.info("demand model WAPE %.4f, same-month-last-year baseline WAPE %.4f",
             scores["model_wape"] or float("nan"), scores["baseline_wape"] or float("nan"))
    return predictions


def demand_forecast_scores(spark: SparkSession, root: str,
                           holdout_start: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """WAPE of the demand model and of the same-month-last-year baseline on the
    holdout keys with a known actual."""
    t = tables(spark, root)
    return score_predictions(t, materialize(_predict(t, holdout_start)))
