-- sales_anomalies: DuckDB statement of the expected result over the input tables.
WITH sales AS (
    SELECT date, product_code, customer_code, sold_quantity,
           CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year
    FROM fact_sales_monthly
),
price AS (
    SELECT product_code, fiscal_year, CAST(gross_price AS DOUBLE) AS gross_price FROM gross_price
),
gross_rows AS (
    SELECT s.*, p.gross_price * CAST(s.sold_quantity AS DOUBLE) AS gross_sales
    FROM sales s
    LEFT JOIN price p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
),
cat_all AS (
    SELECT r.*, d.category FROM gross_rows r LEFT JOIN dim_product d ON d.product_code = r.product_code
),
months AS (SELECT DISTINCT date FROM cat_all WHERE date IS NOT NULL),
cats AS (SELECT DISTINCT category FROM cat_all),
sums AS (SELECT category, date, sum(gross_sales) AS s FROM cat_all WHERE date IS NOT NULL GROUP BY ALL),
monthly AS (
    SELECT c.category, m.date, coalesce(s.s, 0) AS gross_sales
    FROM cats c CROSS JOIN months m
    LEFT JOIN sums s ON s.category IS NOT DISTINCT FROM c.category AND s.date = m.date
),
med AS (SELECT category, quantile_cont(gross_sales, 0.5) AS median FROM monthly GROUP BY category),
dev AS (SELECT m.*, med.median FROM monthly m JOIN med ON med.category IS NOT DISTINCT FROM m.category),
mad AS (SELECT category, quantile_cont(abs(gross_sales - median), 0.5) AS mad FROM dev GROUP BY category)
SELECT d.category, d.date, d.gross_sales, d.median, mad.mad,
       CASE WHEN mad.mad = 0 THEN abs(d.gross_sales - d.median) > 0
            ELSE abs(d.gross_sales - d.median) > 3 * mad.mad END AS is_anomaly
FROM dev d JOIN mad ON mad.category IS NOT DISTINCT FROM d.category
