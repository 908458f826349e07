-- stream_category_revenue: DuckDB statement of the expected result over the input tables.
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
price AS (
    SELECT product_code, fiscal_year, CAST(gross_price AS DOUBLE) AS gross_price FROM gross_price
),
rows AS (
    SELECT d.category, l.fiscal_year, p.gross_price * CAST(l.sold_quantity AS DOUBLE) AS gross_sales
    FROM (SELECT *, CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year FROM latest) l
    LEFT JOIN price p ON p.product_code = l.product_code AND p.fiscal_year = l.fiscal_year
    LEFT JOIN dim_product d ON d.product_code = l.product_code
    WHERE d.category IS NOT NULL AND l.fiscal_year IS NOT NULL
)
SELECT fiscal_year, category, coalesce(sum(gross_sales), 0) AS gross_sales, count(*) AS sales FROM rows GROUP BY ALL
