-- stream_on_time_quantities: DuckDB statement of the expected result over the input tables.
WITH r AS (
    SELECT date, sold_quantity,
           epoch_us(ingested_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC') <= 10 * 86400000000 AS on_time
    FROM fact_sales_monthly WHERE date IS NOT NULL
)
SELECT date, count(*) FILTER (WHERE on_time) AS on_time_rows, count(*) FILTER (WHERE NOT on_time) AS late_rows,
       CAST(coalesce(sum(sold_quantity) FILTER (WHERE on_time), 0) AS BIGINT) AS on_time_quantity
FROM r GROUP BY date
