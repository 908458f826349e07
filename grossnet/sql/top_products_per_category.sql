-- top_products_per_category: DuckDB statement of the expected result over the input tables.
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
per_product AS (
    SELECT category, product_code, coalesce(sum(gross_sales), 0) AS gross_sales
    FROM cat_all WHERE category IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY gross_sales DESC, product_code) AS INTEGER) AS position
    FROM per_product
)
SELECT category, position, product_code, gross_sales FROM ranked WHERE position <= 3
