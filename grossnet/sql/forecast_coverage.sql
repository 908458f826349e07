-- forecast_coverage: DuckDB statement of the expected result over the input tables.
WITH s AS (
    SELECT DISTINCT date, product_code, customer_code FROM fact_sales_monthly
    WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
), f AS (
    SELECT DISTINCT date, product_code, customer_code FROM fact_forecast_monthly
    WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
), k AS (
    SELECT coalesce(s.date, f.date) AS date, s.date IS NOT NULL AS in_s, f.date IS NOT NULL AS in_f
    FROM s FULL OUTER JOIN f ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
)
SELECT CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year,
       count(*) FILTER (WHERE in_s AND in_f) AS both,
       count(*) FILTER (WHERE in_s AND NOT in_f) AS sales_only,
       count(*) FILTER (WHERE NOT in_s AND in_f) AS forecast_only
FROM k WHERE date <= (SELECT max(date) FROM fact_sales_monthly)
GROUP BY 1
