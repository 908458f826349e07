-- latest_sales_versions: DuckDB statement of the expected result over the input tables.
WITH latest AS (
    SELECT date, product_code, customer_code, sold_quantity, ingested_at, versions
    FROM (
        SELECT date, product_code, customer_code, sold_quantity, ingested_at,
               row_number() OVER (PARTITION BY date, product_code, customer_code
                                  ORDER BY ingested_at DESC, sold_quantity DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY date, product_code, customer_code) AS versions
        FROM fact_sales_monthly
        WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM latest
