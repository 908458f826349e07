-- split_deductions_by_year: DuckDB statement of the expected result over the input tables.
SELECT CASE WHEN year(date) <= 2020 THEN '18_20' ELSE '21_22' END AS half, date,
       CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year, CASE WHEN regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) END AS customer_code, product_code,
       CAST(discounts_pct AS DOUBLE) AS discounts_pct, CAST(other_deductions_pct AS DOUBLE) AS other_deductions_pct
FROM post_invoice_deductions WHERE date IS NOT NULL
