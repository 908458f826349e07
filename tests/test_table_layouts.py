"""Tables stored as folders of part files, and files that are no tables."""

from __future__ import annotations

import os

from grossnet.sources.catalog import discover_tables
from grossnet.sources.tables import read_table
from grossnet.streaming import sales_stream
from grossnet.streaming.sales_stream import read_sales_stream, table_source

from tests.conftest import write_tables


def streamed_rows(spark, root, scratch, name):
    query = read_sales_stream(spark, table_source(root, "fact_sales_monthly"), 100).writeStream \
        .format("parquet").option("checkpointLocation", f"{scratch}/{name}-progress") \
        .trigger(availableNow=True).start(f"{scratch}/{name}")
    query.awaitTermination()
    return spark.read.parquet(f"{scratch}/{name}").count()


def test_stream_reads_every_file_of_a_table(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "fact_sales_monthly")
    rows.repartition(3).write.parquet(f"{scratch}/root/fact_sales_monthly.parquet")
    assert streamed_rows(spark, sf0001, scratch, "single") == rows.count()
    assert streamed_rows(spark, f"{scratch}/root", scratch, "folder") == rows.count()


def test_other_files_are_no_tables(spark, sf0001, scratch):
    read_table(spark, sf0001, "dim_market").write.parquet(f"{scratch}/dim_market.parquet")
    with open(os.path.join(scratch, "tables.json"), "w") as other:
        other.write("{}")
    assert [r["table_name"] for r in discover_tables(spark, scratch).collect()] == ["dim_market"]


def test_streams_without_usable_rows_give_empty_tables(spark, scratch):
    keyless = {"fact_sales_monthly": [{"customer_code": 1, "sold_quantity": 3}]}
    for name, rows in (("none", {}), ("keyless", keyless)):
        root = write_tables(spark, f"{scratch}/{name}", rows)
        for job in (sales_stream.incremental_pnl_upsert, sales_stream.stream_category_revenue,
                    sales_stream.stream_on_time_quantities):
            assert job(spark, root).count() == 0
