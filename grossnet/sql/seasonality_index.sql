-- seasonality_index: DuckDB statement of the expected result over the input tables.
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
dated AS (SELECT * FROM cat_all WHERE date IS NOT NULL),
complete_years AS (SELECT fiscal_year FROM dated GROUP BY fiscal_year HAVING count(DISTINCT month(date)) = 12),
kept AS (SELECT * FROM dated WHERE fiscal_year IN (SELECT fiscal_year FROM complete_years)),
grid AS (SELECT DISTINCT category, m.month_number FROM kept, (SELECT unnest(range(1, 13)) AS month_number) m),
sums AS (SELECT category, month(date) AS month_number, sum(gross_sales) AS s FROM kept GROUP BY ALL),
monthly AS (
    SELECT g.category, CAST(g.month_number AS INTEGER) AS month_number, coalesce(s.s, 0) AS gross_sales
    FROM grid g LEFT JOIN sums s ON s.category IS NOT DISTINCT FROM g.category AND s.month_number = g.month_number
)
SELECT category, month_number, gross_sales,
       gross_sales / NULLIF(sum(gross_sales) OVER (PARTITION BY category) / 12, 0) AS seasonal_index
FROM monthly
