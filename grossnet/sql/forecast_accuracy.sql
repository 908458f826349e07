-- forecast_accuracy: DuckDB statement of the expected result over the input tables.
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
),
fk AS (
    SELECT date, product_code, customer_code, CAST(coalesce(sum(forecast_quantity), 0) AS BIGINT) AS forecast
    FROM (SELECT DISTINCT * FROM fact_forecast_monthly
          WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL)
    GROUP BY ALL
),
k AS (
    SELECT coalesce(a.date, f.date) AS date, coalesce(a.product_code, f.product_code) AS product_code,
           CAST(coalesce(a.sold_quantity, 0) AS BIGINT) AS actual, coalesce(f.forecast, 0) AS forecast
    FROM latest a FULL OUTER JOIN fk f
      ON a.date = f.date AND a.product_code = f.product_code AND a.customer_code = f.customer_code
),
rows AS (
    SELECT d.category, CAST(year(k.date) + CASE WHEN month(k.date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year, k.actual, k.forecast
    FROM k LEFT JOIN dim_product d ON d.product_code = k.product_code
    WHERE k.date <= (SELECT max(date) FROM fact_sales_monthly)
)
SELECT category, fiscal_year, CAST(sum(actual) AS BIGINT) AS actual_quantity,
       CAST(sum(forecast) AS BIGINT) AS forecast_quantity,
       CAST(sum(abs(forecast - actual)) AS BIGINT) AS abs_error,
       CAST(sum(forecast) - sum(actual) AS BIGINT) AS bias,
       100.0 * sum(abs(forecast - actual)) / NULLIF(sum(actual), 0) AS wape_pct
FROM rows GROUP BY ALL
