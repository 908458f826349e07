-- distinct_product_hierarchy: DuckDB statement of the expected result over the input tables.
SELECT DISTINCT division, segment, category FROM dim_product
