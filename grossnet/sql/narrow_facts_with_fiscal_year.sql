-- narrow_facts_with_fiscal_year: DuckDB statement of the expected result over the input tables.
SELECT date, product_code, customer_code, sold_quantity, ingested_at, CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year
FROM fact_sales_monthly
