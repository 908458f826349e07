-- restate_stored_sales: DuckDB statement of the expected result over the input tables.
WITH s AS (
    SELECT row_number() OVER () AS row, date, product_code, customer_code, sold_quantity,
           CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year
    FROM fact_sales_monthly
), pre AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_code, fiscal_year, max(pre_invoice_discount_pct) AS pre_invoice_discount_pct
    FROM pre_invoice_deductions GROUP BY ALL
), post AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_code, product_code, date, discounts_pct, other_deductions_pct
    FROM post_invoice_deductions
    QUALIFY row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS BIGINT) END, product_code, date
                               ORDER BY discounts_pct DESC NULLS LAST, other_deductions_pct DESC NULLS LAST) = 1
), price AS (
    SELECT product_code, fiscal_year, max(gross_price) AS gross_price FROM gross_price GROUP BY ALL
), j AS (
    SELECT s.*, p.gross_price, pre.pre_invoice_discount_pct, post.discounts_pct, post.other_deductions_pct
    FROM s
    LEFT JOIN post ON post.customer_code = s.customer_code AND post.product_code = s.product_code AND post.date = s.date
    LEFT JOIN price p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
    LEFT JOIN pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
), g AS (
    SELECT *, CAST(round(CAST(sold_quantity AS DECIMAL(38,10)) * gross_price, 10) AS DECIMAL(20,10)) AS gross_sale FROM j
), n AS (
    SELECT *, CAST(round(gross_sale - CAST(gross_sale * pre_invoice_discount_pct AS DECIMAL(38,20)), 10) AS DECIMAL(20,10)) AS net_invoice_sale FROM g
)
SELECT date, fiscal_year, product_code, customer_code, sold_quantity, gross_sale, net_invoice_sale,
       CAST(round(net_invoice_sale - (CAST(gross_sale * discounts_pct AS DECIMAL(38,20)) + CAST(gross_sale * other_deductions_pct AS DECIMAL(38,20))), 10) AS DECIMAL(20,10)) AS net_sale
FROM n
