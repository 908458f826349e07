-- orphan_deductions: DuckDB statement of the expected result over the input tables.
SELECT p.customer_code, p.product_code, p.date, p.discounts_pct, p.other_deductions_pct
FROM post_invoice_deductions p
WHERE NOT EXISTS (
    SELECT 1 FROM fact_sales_monthly s
    WHERE s.customer_code = CASE WHEN regexp_full_match(regexp_replace(p.customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(p.customer_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AND s.product_code = p.product_code AND s.date = p.date
)
