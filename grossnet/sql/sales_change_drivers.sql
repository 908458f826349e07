-- sales_change_drivers: DuckDB statement of the expected result over the input tables.
WITH gross AS (
    SELECT s.product_code, CAST(date_trunc('month', s.date) AS DATE) AS month, s.sold_quantity,
           CAST(p.gross_price AS DOUBLE) * s.sold_quantity AS gross_sales
    FROM fact_sales_monthly s
    JOIN gross_price p ON p.product_code = s.product_code
     AND p.fiscal_year = year(s.date) + CASE WHEN month(s.date) >= 9 THEN 1 ELSE 0 END
    WHERE s.sold_quantity IS NOT NULL AND p.gross_price IS NOT NULL
), months AS (
    SELECT product_code, month, CAST(sum(sold_quantity) AS DOUBLE) AS units, sum(gross_sales) AS sales FROM gross GROUP BY ALL
), keys AS (
    SELECT product_code, month FROM months
    UNION SELECT product_code, CAST(month + INTERVAL 12 MONTH AS DATE) FROM months
), pairs AS (
    SELECT k.product_code, k.month, coalesce(a.units, 0) AS u, coalesce(a.sales, 0) AS s,
           coalesce(b.units, 0) AS pu, coalesce(b.sales, 0) AS ps
    FROM keys k
    LEFT JOIN months a ON a.product_code = k.product_code AND a.month = k.month
    LEFT JOIN months b ON b.product_code = k.product_code AND b.month + INTERVAL 12 MONTH = k.month
    WHERE k.month BETWEEN (SELECT min(month) + INTERVAL 12 MONTH FROM months) AND (SELECT max(month) FROM months)
)
SELECT d.category, month, sum(s) AS gross_sales, sum(ps) AS previous_gross_sales,
       coalesce(sum((u - pu) * ps / pu) FILTER (u > 0 AND pu > 0), 0) AS volume_effect,
       coalesce(sum((s / u - ps / pu) * u) FILTER (u > 0 AND pu > 0), 0) AS price_effect,
       coalesce(sum(s - ps) FILTER (NOT (u > 0 AND pu > 0)), 0) AS assortment_effect
FROM pairs LEFT JOIN dim_product d ON d.product_code = pairs.product_code
GROUP BY ALL
