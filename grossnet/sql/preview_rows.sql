-- preview_rows: DuckDB statement of the expected result over the input tables.
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, product_code COLLATE C NULLS LAST, customer_code NULLS LAST,
        ingested_at NULLS LAST, sold_quantity NULLS LAST, product COLLATE C NULLS LAST, customer_name COLLATE C NULLS LAST,
        division COLLATE C NULLS LAST, category COLLATE C NULLS LAST, market COLLATE C NULLS LAST,
        platform COLLATE C NULLS LAST, channel COLLATE C NULLS LAST) AS INTEGER) AS position,
       date, product_code, customer_code, sold_quantity, product, customer_name, division, category,
       market, platform, channel, ingested_at
FROM fact_sales_monthly
ORDER BY position LIMIT 10
