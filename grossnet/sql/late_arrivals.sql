-- late_arrivals: DuckDB statement of the expected result over the input tables.
SELECT date, product_code, customer_code, sold_quantity, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400000000) AS INTEGER) AS days_late
FROM fact_sales_monthly
WHERE date IS NOT NULL
  AND epoch_us(ingested_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC') > 30 * 86400000000
