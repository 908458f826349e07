-- avg_unit_cost: DuckDB statement of the expected result over the input tables.
SELECT d.category, CAST(m.cost_year AS SMALLINT) AS cost_year,
       avg(CAST(m.manufacturing_cost AS DOUBLE)) AS avg_manufacturing_cost
FROM manufacturing_cost m JOIN dim_product d ON d.product_code = m.product_code
WHERE d.category IS NOT NULL AND m.cost_year IS NOT NULL
GROUP BY ALL HAVING avg(CAST(m.manufacturing_cost AS DOUBLE)) IS NOT NULL
