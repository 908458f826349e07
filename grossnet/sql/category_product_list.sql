-- category_product_list: DuckDB statement of the expected result over the input tables.
SELECT category, string_agg(product, ',' ORDER BY product COLLATE C) AS products,
       CAST(count(*) AS INTEGER) AS product_count
FROM (SELECT DISTINCT category, product FROM dim_product WHERE category IS NOT NULL AND product IS NOT NULL)
GROUP BY category
