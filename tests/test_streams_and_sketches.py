"""Streaming jobs against batch results, restart behaviour, the sketches
against exact counts, and the demand model against its baseline."""

from __future__ import annotations

import math
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from grossnet.operators.pnl import pnl_rows, sales_rows, with_gross_sales
from grossnet.plans.common import sum0, with_category
from grossnet.plans import customers, forecast, profiling
from grossnet.plans.versions import current_versions
from grossnet.sources.tables import TableSet
from grossnet.streaming import sales_stream as S
from tests.oracle import _close


def _arrival_files(spark, root, folder, parts=4):
    """The sales fact cut into several files, as rows would arrive over time."""
    fact = TableSet(spark, root)["fact_sales_monthly"]
    fact.repartition(parts, "ingested_at").write.mode("overwrite").parquet(folder)
    return folder


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_matches_pnl_of_current_versions(spark, sf0001, scratch):
    source = _arrival_files(spark, sf0001, f"{scratch}/arrivals")
    t = TableSet(spark, sf0001)
    got = S.incremental_pnl_upsert_job(spark, sf0001, source, f"{scratch}/pnl",
                                       f"{scratch}/ckpt", max_files_per_trigger=1)
    current = current_versions(t["fact_sales_monthly"]).drop("versions")
    want = pnl_rows(sales_rows(current, extra=["ingested_at"]), t["gross_price"],
                    t["pre_invoice_deductions"], t["post_invoice_deductions"],
                    t["manufacturing_cost"], t["dim_customer"], t["freight_cost"])
    cols = ["date", "product_code", "customer_code", "sold_quantity", "ingested_at", "net_profit"]
    g, w = _rows(got, cols), _rows(want.select(*got.columns), cols)
    assert len(g) == len(w)
    assert all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, w))


def test_small_files_share_a_batch(spark, sf0001, scratch):
    TableSet(spark, sf0001)["fact_sales_monthly"].repartition(6).write.parquet(f"{scratch}/all")
    S.stream_on_time_quantities_job(spark, f"{scratch}/all", f"{scratch}/sink", f"{scratch}/ckpt")
    assert S.CommittedLog(f"{scratch}/sink").read(spark).select("batch_id").distinct().count() == 1


def test_on_time_totals_survive_a_restart(spark, sf0001, scratch):
    fact = TableSet(spark, sf0001)["fact_sales_monthly"]
    fact.repartition(4, "ingested_at").write.parquet(f"{scratch}/all")
    files = sorted(p for p in os.listdir(f"{scratch}/all") if p.endswith(".parquet"))
    arrivals = f"{scratch}/arrivals"
    os.makedirs(arrivals)
    for name in files[:2]:
        shutil.copy(f"{scratch}/all/{name}", arrivals)
    S.stream_on_time_quantities_job(spark, arrivals, f"{scratch}/sink", f"{scratch}/ckpt", 10)
    # the job stops; more files arrive; a restart with the same checkpoint resumes
    for name in files[2:]:
        shutil.copy(f"{scratch}/all/{name}", arrivals)
    got = S.stream_on_time_quantities_job(spark, arrivals, f"{scratch}/sink", f"{scratch}/ckpt", 10)
    want = S.on_time_updates(fact, 10)
    cols = ["date", "on_time_rows", "late_rows", "on_time_quantity"]
    assert _rows(got, cols) == _rows(want, cols)
    # brute force over the rows themselves
    pdf = fact.where("date is not null").select("date", "ingested_at").toPandas()
    close = pd.to_datetime(pdf["date"]) + pd.offsets.MonthBegin(1)
    ingested = pd.to_datetime(pdf["ingested_at"])
    if ingested.dt.tz is not None:
        ingested = ingested.dt.tz_convert("UTC").dt.tz_localize(None)
    on_time = (ingested - close) <= pd.Timedelta(days=10)
    assert sum(r.on_time_rows for r in got.collect()) == int(on_time.sum())


def test_category_stream_matches_batch_across_a_restart(spark, sf0001, scratch):
    staged = _arrival_files(spark, sf0001, f"{scratch}/staged", parts=4)
    files = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    arrivals = f"{scratch}/arrivals"
    os.makedirs(arrivals)
    shutil.copy(f"{staged}/{files[0]}", arrivals)
    S.stream_category_revenue_job(spark, sf0001, arrivals, f"{scratch}/v", f"{scratch}/c")
    # the job stops; the remaining files arrive; a restart resumes from the checkpoint
    for name in files[1:]:
        shutil.copy(f"{staged}/{name}", arrivals)
    got = S.stream_category_revenue_job(spark, sf0001, arrivals, f"{scratch}/v", f"{scratch}/c")
    t = TableSet(spark, sf0001)
    rows = with_category(with_gross_sales(sales_rows(current_versions(t["fact_sales_monthly"])),
                                          t["gross_price"]), t["dim_product"])
    want = (rows.where("category is not null and fiscal_year is not null")
            .groupBy("fiscal_year", "category").agg(sum0("gross_sales"), F.count("*").alias("sales")))
    g = _rows(got, ["fiscal_year", "category", "gross_sales", "sales"])
    w = _rows(want, ["fiscal_year", "category", "gross_sales", "sales"])
    assert len(g) == len(w) and all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, w))


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(r.table_name, r.column_name): r.distinct_values
             for r in profiling.distinct_counts(spark, sf001).collect()}
    for r in profiling.approx_distinct_counts(spark, sf001).collect():
        want = exact[r.table_name, r.column_name]
        assert (r.distinct_estimate == 0) if want == 0 else \
            abs(r.distinct_estimate - want) <= 0.05 * want


def test_frequent_customers_meet_their_bounds(spark, sf001):
    share = 0.01
    counts = (TableSet(spark, sf001)["fact_sales_monthly"].where("customer_code is not null")
              .groupBy("customer_code").count().collect())
    n = sum(r["count"] for r in counts)
    exact = {r.customer_code: r["count"] for r in counts}
    got = {r.customer_code: r.rows_estimate
           for r in customers.approx_frequent_customers(spark, sf001, share).collect()}
    assert {c for c, f in exact.items() if f >= share * n} <= set(got)
    assert all(exact[c] >= share * n / 2 for c in got)
    assert all(math.isclose(est, exact[c], rel_tol=0.10) for c, est in got.items())


def test_demand_model_beats_the_baseline(spark, sf001):
    scores = forecast.demand_forecast_scores(spark, sf001).first()
    assert scores.model_wape <= 0.95 * scores.baseline_wape
    preds = forecast.demand_forecast_model(spark, sf001)
    assert preds.where("predicted_quantity < 0").count() == 0
    holdout = current_versions(TableSet(spark, sf001)["fact_sales_monthly"]) \
        .where("date >= date'2021-01-01'").count()
    assert preds.count() == holdout


def test_compacted_upsert_table_reads_the_same(spark, sf0001, scratch):
    staged = _arrival_files(spark, sf0001, f"{scratch}/staged", parts=4)
    files = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    arrivals = f"{scratch}/arrivals"
    os.makedirs(arrivals)
    for name in files[:2]:
        shutil.copy(f"{staged}/{name}", arrivals)
    S.incremental_pnl_upsert_job(spark, sf0001, arrivals, f"{scratch}/pnl", f"{scratch}/ckpt")
    S.compact_change_log(spark, f"{scratch}/pnl", S.SALE_KEY)
    for name in files[2:]:
        shutil.copy(f"{staged}/{name}", arrivals)
    compacted = S.incremental_pnl_upsert_job(spark, sf0001, arrivals, f"{scratch}/pnl",
                                             f"{scratch}/ckpt")
    cols = ["date", "product_code", "customer_code", "sold_quantity", "ingested_at", "net_profit"]
    whole = S.incremental_pnl_upsert_job(spark, sf0001, staged, f"{scratch}/pnl2", f"{scratch}/ckpt2",
                                         max_files_per_trigger=4)
    g, w = _rows(compacted, cols), _rows(whole, cols)
    assert len(g) == len(w) and all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, w))


def test_late_arrival_impact_against_brute_force(spark, sf0001):
    from grossnet.plans.versions import late_arrival_impact
    t = TableSet(spark, sf0001)
    fact = t["fact_sales_monthly"].select("date", "product_code", "customer_code", "sold_quantity",
                                          "ingested_at").toPandas()
    price = t["gross_price"].toPandas()
    product = t["dim_product"].select("product_code", "category").toPandas()
    fact = fact.dropna(subset=["date", "product_code", "customer_code"]).copy()
    fact["close"] = pd.to_datetime(fact["date"]) + pd.offsets.MonthBegin(1)
    ingested = pd.to_datetime(fact["ingested_at"])
    if ingested.dt.tz is not None:
        ingested = ingested.dt.tz_convert("UTC").dt.tz_localize(None)
    fact["on_time"] = (ingested - fact["close"]) <= pd.Timedelta(days=30)
    fact["q"] = fact["sold_quantity"].fillna(-(2 ** 40))

    def newest(df):
        df = df.sort_values(["ingested_at", "q"])
        return df.groupby(["date", "product_code", "customer_code"], as_index=False).tail(1)

    def totals(versions):
        v = versions.copy()
        d = pd.to_datetime(v["date"])
        v["fiscal_year"] = d.dt.year + (d.dt.month >= 9).astype(int)
        v = v.merge(price.assign(gp=price["gross_price"].astype(float)),
                    on=["product_code", "fiscal_year"], how="left")
        v["gross"] = v["gp"] * v["sold_quantity"]
        v = v.merge(product, on="product_code", how="left").dropna(subset=["category"])
        return v.groupby(["fiscal_year", "category"])["gross"].sum(min_count=0)

    final, reported = totals(newest(fact)), totals(newest(fact[fact["on_time"]]))
    got = {(r.fiscal_year, r.category): r for r in late_arrival_impact(spark, sf0001).collect()}
    assert set(got) == set(final.index) | set(reported.index)
    for key, row in got.items():
        assert row.final_gross_sales == pytest.approx(final.get(key, 0.0), rel=1e-9, abs=1e-6)
        assert row.reported_gross_sales == pytest.approx(reported.get(key, 0.0), rel=1e-9, abs=1e-6)
