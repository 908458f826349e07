-- encode_categories: DuckDB statement of the expected result over the input tables.
WITH codes AS (
    SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE C) - 1 AS INTEGER) AS category_code
    FROM (SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL)
)
SELECT p.product_code, p.category, c.category_code
FROM dim_product p LEFT JOIN codes c ON c.category = p.category
