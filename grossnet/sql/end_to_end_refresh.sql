-- end_to_end_refresh: DuckDB statement of the expected result over the input tables.
WITH sales AS (
    SELECT date, product_code, customer_code, sold_quantity,
           CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year
    FROM fact_sales_monthly
    WHERE NOT ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)) OR (sold_quantity IS NOT NULL AND (sold_quantity < -32768 OR sold_quantity > 32767)))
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
joined AS (
    SELECT s.date, s.fiscal_year, s.product_code, s.customer_code, s.sold_quantity,
           p.gross_price * CAST(s.sold_quantity AS DOUBLE) AS gross_sales,
           pre.pre_invoice_discount_pct, post.discounts_pct, post.other_deductions_pct,
           uc.manufacturing_cost, f.freight_pct, f.other_cost_pct
    FROM sales s
    LEFT JOIN post ON post.customer_code = s.customer_code AND post.product_code = s.product_code
                  AND post.date = s.date
    LEFT JOIN price p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
    LEFT JOIN pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
    LEFT JOIN unit_cost uc ON uc.product_code = s.product_code AND uc.cost_year = s.fiscal_year
    LEFT JOIN dim_customer c ON c.customer_code = s.customer_code
    LEFT JOIN freight f ON f.market = c.market AND f.fiscal_year = s.fiscal_year
),
steps AS (
    SELECT *, gross_sales - gross_sales * pre_invoice_discount_pct AS net_invoice_sales
    FROM joined
),
steps2 AS (
    SELECT *,
           net_invoice_sales - (gross_sales * discounts_pct + gross_sales * other_deductions_pct)
               AS net_sales,
           CAST(sold_quantity AS DOUBLE) * manufacturing_cost + gross_sales * freight_pct
               + gross_sales * other_cost_pct AS cost_of_goods
    FROM steps
),
pnl AS (
    SELECT date, fiscal_year, product_code, customer_code, sold_quantity, gross_sales,
           net_invoice_sales, net_sales, cost_of_goods,
           (net_sales - cost_of_goods) / NULLIF(net_sales, 0) * 100 AS gross_margin_pct,
           net_sales - cost_of_goods AS net_profit
    FROM steps2
)
SELECT 'dim_customer' AS table_name, count(*) AS rows FROM dim_customer WHERE NOT ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)))
UNION ALL
SELECT 'dim_market' AS table_name, count(*) AS rows FROM dim_market WHERE NOT false
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS rows FROM dim_product WHERE NOT false
UNION ALL
SELECT 'gross_price' AS table_name, count(*) AS rows FROM gross_price WHERE NOT ((fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))
UNION ALL
SELECT 'manufacturing_cost' AS table_name, count(*) AS rows FROM manufacturing_cost WHERE NOT ((cost_year IS NOT NULL AND (cost_year < -32768 OR cost_year > 32767)))
UNION ALL
SELECT 'freight_cost' AS table_name, count(*) AS rows FROM freight_cost WHERE NOT ((fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, count(*) AS rows FROM pre_invoice_deductions WHERE NOT ((customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL)) OR (fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, count(*) AS rows FROM fact_forecast_monthly WHERE NOT ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)) OR (forecast_quantity IS NOT NULL AND (forecast_quantity < -32768 OR forecast_quantity > 32767)))
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, count(*) AS rows FROM pnl
UNION ALL
SELECT 'post_invoice_deductions_18_20' AS table_name, count(*) AS rows FROM post_invoice_deductions WHERE NOT ((customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL))) AND date IS NOT NULL AND year(date) <= 2020
UNION ALL
SELECT 'post_invoice_deductions_21_22' AS table_name, count(*) AS rows FROM post_invoice_deductions WHERE NOT ((customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL))) AND date IS NOT NULL AND year(date) > 2020
