"""grossnet: gross-to-net sales and profitability analytics on Spark.

The package turns a monthly sales star schema (two facts, three dimensions and
five rate tables) into a per-row profit and loss and the category, customer,
market and forecast reports built on it.  Every job is a lazy DataFrame plan
executed by Spark; nothing is pulled through the driver.

Layout:
    sources/    table schemas, reading, discovery, publishing, JDBC import
    functions/  column expressions (fiscal calendar, code parsing, rounding)
    operators/  DataFrame -> DataFrame building blocks (P&L joins, ranking, stats)
    plans/      jobs of (spark, root, ...) that read tables and return results
    streaming/  Structured Streaming jobs over arriving sales rows
"""

__version__ = "0.1.0"
