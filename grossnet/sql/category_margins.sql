-- category_margins: DuckDB statement of the expected result over the input tables.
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
),
cat_rows AS (
    SELECT d.category, pnl.fiscal_year, uc.manufacturing_cost, pnl.cost_of_goods,
           pnl.gross_sales, pnl.net_sales, pnl.net_profit
    FROM pnl
    LEFT JOIN unit_cost uc ON uc.product_code = pnl.product_code AND uc.cost_year = pnl.fiscal_year
    LEFT JOIN dim_product d ON d.product_code = pnl.product_code
    WHERE d.category IS NOT NULL AND pnl.fiscal_year IS NOT NULL
),
category_pnl AS (
    SELECT category, fiscal_year,
           coalesce(sum(manufacturing_cost), 0) / 1000000 AS manufacturing_cost_millions,
           coalesce(sum(cost_of_goods), 0) / 1000000 AS cost_of_goods_millions,
           coalesce(sum(gross_sales), 0) / 1000000 AS gross_sales_millions,
           coalesce(sum(net_sales), 0) / 1000000 AS net_sales_millions,
           coalesce(sum(net_profit), 0) / 1000000 AS net_profit_millions
    FROM cat_rows GROUP BY category, fiscal_year
)
SELECT *,
       coalesce(100 * (gross_sales_millions - manufacturing_cost_millions) / NULLIF(gross_sales_millions, 0), 0) AS manufacturing_gross_margin_pct,
       coalesce(100 * (gross_sales_millions - cost_of_goods_millions) / NULLIF(gross_sales_millions, 0), 0) AS gross_margin_pct,
       coalesce(100 * net_profit_millions / NULLIF(gross_sales_millions, 0), 0) AS net_profit_gross_sales_margin_pct,
       coalesce(100 * net_profit_millions / NULLIF(net_sales_millions, 0), 0) AS net_profit_net_sales_margin_pct
FROM category_pnl
