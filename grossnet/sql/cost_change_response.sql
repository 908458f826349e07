-- cost_change_response: DuckDB statement of the expected result over the input tables.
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
complete AS (
    SELECT fiscal_year FROM sales GROUP BY fiscal_year HAVING count(DISTINCT month(date)) = 12
), cost AS (
    SELECT product_code, cost_year AS fiscal_year, avg(manufacturing_cost) AS cost FROM unit_cost GROUP BY ALL
), years AS (
    SELECT p.product_code, p.fiscal_year, c.cost, sum(gross_sales) AS g, sum(net_sales) AS n, sum(net_profit) / sum(net_sales) * 100 AS margin
    FROM pnl p JOIN complete USING (fiscal_year)
    JOIN cost c ON c.product_code = p.product_code AND c.fiscal_year = p.fiscal_year
    WHERE net_profit IS NOT NULL
    GROUP BY ALL HAVING c.cost > 0 AND sum(gross_sales) > 0 AND sum(net_sales) > 0
), pairs AS (
    SELECT b.product_code, (b.cost - a.cost) / a.cost * 100 AS c, (b.g - a.g) / a.g * 100 AS s, b.margin - a.margin AS m
    FROM years a JOIN years b ON b.product_code = a.product_code AND b.fiscal_year = a.fiscal_year + 1
)
SELECT d.category, count(*) AS pairs, corr(c, s) AS sales_correlation, corr(c, m) AS margin_correlation,
       avg(s) FILTER (c > 0) AS sales_change_cost_up, avg(s) FILTER (c < 0) AS sales_change_cost_down,
       avg(m) FILTER (c > 0) AS margin_change_cost_up, avg(m) FILTER (c < 0) AS margin_change_cost_down
FROM pairs JOIN dim_product d USING (product_code)
GROUP BY ALL
