-- category_yoy_growth: DuckDB statement of the expected result over the input tables.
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
kept AS (
    SELECT r.*, d.category FROM gross_rows r LEFT JOIN dim_product d ON d.product_code = r.product_code
    WHERE d.category IS NOT NULL AND r.fiscal_year IS NOT NULL
),
grid AS (
    SELECT c.category, y.fiscal_year
    FROM (SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL) c,
         (SELECT DISTINCT fiscal_year FROM kept) y
),
totals AS (SELECT fiscal_year, category, sum(gross_sales) AS total FROM kept GROUP BY ALL),
g AS (
    SELECT g.category, g.fiscal_year, coalesce(t.total, 0) AS gross_sales
    FROM grid g LEFT JOIN totals t ON t.category = g.category AND t.fiscal_year = g.fiscal_year
)
SELECT a.category, a.fiscal_year, a.gross_sales,
       100 * (a.gross_sales - p.gross_sales) / NULLIF(p.gross_sales, 0) AS growth_pct
FROM g a LEFT JOIN g p ON p.category = a.category AND p.fiscal_year = a.fiscal_year - 1
