-- rows_per_year: DuckDB statement of the expected result over the input tables.
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS rows
FROM post_invoice_deductions WHERE date IS NOT NULL GROUP BY 1
