-- missed_lookups: DuckDB statement of the expected result over the input tables.
WITH sales AS (
    SELECT date, product_code, customer_code, sold_quantity,
           CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year
    FROM fact_sales_monthly
),
price AS (
    SELECT product_code, fiscal_year, CAST(gross_price AS DOUBLE) AS gross_price FROM gross_price
),
pre AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_code, fiscal_year,
           CAST(pre_invoice_discount_pct AS DOUBLE) AS pre_invoice_discount_pct
    FROM pre_invoice_deductions
),
post AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_code, product_code, date,
           CAST(discounts_pct AS DOUBLE) AS discounts_pct,
           CAST(other_deductions_pct AS DOUBLE) AS other_deductions_pct
    FROM post_invoice_deductions
),
unit_cost AS (
    SELECT product_code, cost_year, CAST(manufacturing_cost AS DOUBLE) AS manufacturing_cost
    FROM manufacturing_cost
),
freight AS (
    SELECT market, fiscal_year, CAST(freight_pct AS DOUBLE) AS freight_pct,
           CAST(other_cost_pct AS DOUBLE) AS other_cost_pct
    FROM freight_cost
),
m AS (
    SELECT s.fiscal_year,
        (SELECT count(*) FROM price p WHERE p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year) AS m_price,
        (SELECT count(*) FROM pre WHERE pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year) AS m_pre_invoice,
        (SELECT count(*) FROM post WHERE post.customer_code = s.customer_code AND post.product_code = s.product_code AND post.date = s.date) AS m_post_invoice,
        (SELECT count(*) FROM unit_cost uc WHERE uc.product_code = s.product_code AND uc.cost_year = s.fiscal_year) AS m_unit_cost,
        (SELECT count(*) FROM dim_customer c WHERE c.customer_code = s.customer_code) AS m_customer,
        (SELECT count(*) FROM dim_customer c JOIN freight f ON f.market = c.market
          WHERE c.customer_code = s.customer_code AND f.fiscal_year = s.fiscal_year) AS m_freight
    FROM sales s
)
SELECT 'price' AS lookup, fiscal_year, count(*) FILTER (WHERE m_price = 0) AS missed_rows FROM m GROUP BY fiscal_year
UNION ALL
SELECT 'pre_invoice' AS lookup, fiscal_year, count(*) FILTER (WHERE m_pre_invoice = 0) AS missed_rows FROM m GROUP BY fiscal_year
UNION ALL
SELECT 'post_invoice' AS lookup, fiscal_year, count(*) FILTER (WHERE m_post_invoice = 0) AS missed_rows FROM m GROUP BY fiscal_year
UNION ALL
SELECT 'unit_cost' AS lookup, fiscal_year, count(*) FILTER (WHERE m_unit_cost = 0) AS missed_rows FROM m GROUP BY fiscal_year
UNION ALL
SELECT 'customer' AS lookup, fiscal_year, count(*) FILTER (WHERE m_customer = 0) AS missed_rows FROM m GROUP BY fiscal_year
UNION ALL
SELECT 'freight' AS lookup, fiscal_year, count(*) FILTER (WHERE m_freight = 0) AS missed_rows FROM m GROUP BY fiscal_year
