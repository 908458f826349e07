-- split_counts: DuckDB statement of the expected result over the input tables.
SELECT '18_20' AS half, count(*) FILTER (WHERE year(date) <= 2020) AS rows FROM post_invoice_deductions
UNION ALL
SELECT '21_22' AS half, count(*) FILTER (WHERE year(date) > 2020) AS rows FROM post_invoice_deductions
