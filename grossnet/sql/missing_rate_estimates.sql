-- missing_rate_estimates: DuckDB statement of the expected result over the input tables.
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
    SELECT product_code, cost_year AS fiscal_year, CAST(manufacturing_cost AS DOUBLE) AS manufacturing_cost
    FROM manufacturing_cost
),
freight AS (
    SELECT market, fiscal_year, CAST(freight_pct AS DOUBLE) AS freight_pct,
           CAST(other_cost_pct AS DOUBLE) AS other_cost_pct
    FROM freight_cost
),
market_sales AS (SELECT DISTINCT market, fiscal_year FROM sales JOIN dim_customer USING (customer_code)),
post_near AS (
    SELECT s.customer_code, s.product_code, s.date, min_by(r.date, CASE WHEN r.date <= s.date THEN epoch(s.date) - epoch(r.date)
               ELSE 1e12 + epoch(r.date) - epoch(s.date) END) AS used
    FROM (SELECT DISTINCT customer_code, product_code, date FROM sales) s JOIN post r ON r.customer_code = s.customer_code AND r.product_code = s.product_code GROUP BY ALL
),
price_near AS (
    SELECT s.product_code, s.fiscal_year, min_by(r.fiscal_year, CASE WHEN r.fiscal_year <= s.fiscal_year THEN abs(s.fiscal_year) - abs(r.fiscal_year)
               ELSE 1e12 + abs(r.fiscal_year) - abs(s.fiscal_year) END) AS used
    FROM (SELECT DISTINCT product_code, fiscal_year FROM sales) s JOIN price r ON r.product_code = s.product_code GROUP BY ALL
),
pre_near AS (
    SELECT s.customer_code, s.fiscal_year, min_by(r.fiscal_year, CASE WHEN r.fiscal_year <= s.fiscal_year THEN abs(s.fiscal_year) - abs(r.fiscal_year)
               ELSE 1e12 + abs(r.fiscal_year) - abs(s.fiscal_year) END) AS used
    FROM (SELECT DISTINCT customer_code, fiscal_year FROM sales) s JOIN pre r ON r.customer_code = s.customer_code GROUP BY ALL
),
unit_cost_near AS (
    SELECT s.product_code, s.fiscal_year, min_by(r.fiscal_year, CASE WHEN r.fiscal_year <= s.fiscal_year THEN abs(s.fiscal_year) - abs(r.fiscal_year)
               ELSE 1e12 + abs(r.fiscal_year) - abs(s.fiscal_year) END) AS used
    FROM (SELECT DISTINCT product_code, fiscal_year FROM sales) s JOIN unit_cost r ON r.product_code = s.product_code GROUP BY ALL
),
freight_near AS (
    SELECT s.market, s.fiscal_year, min_by(r.fiscal_year, CASE WHEN r.fiscal_year <= s.fiscal_year THEN abs(s.fiscal_year) - abs(r.fiscal_year)
               ELSE 1e12 + abs(r.fiscal_year) - abs(s.fiscal_year) END) AS used
    FROM (SELECT DISTINCT market, fiscal_year FROM market_sales) s JOIN freight r ON r.market = s.market GROUP BY ALL
),
joined AS (
    SELECT (coalesce(an.used <> s.date, false) OR coalesce(bn.used <> s.fiscal_year, false)
            OR coalesce(cn.used <> s.fiscal_year, false) OR coalesce(dn.used <> s.fiscal_year, false)
            OR coalesce(fn.used <> s.fiscal_year, false)) AS taken, s.date, s.fiscal_year, s.product_code, s.customer_code, s.sold_quantity,
           p.gross_price * CAST(s.sold_quantity AS DOUBLE) AS gross_sales,
           pre.pre_invoice_discount_pct, post.discounts_pct, post.other_deductions_pct,
           uc.manufacturing_cost, f.freight_pct, f.other_cost_pct
    FROM sales s
    LEFT JOIN post_near an ON an.customer_code = s.customer_code AND an.product_code = s.product_code AND an.date = s.date
    LEFT JOIN post ON post.customer_code = an.customer_code AND post.product_code = an.product_code AND post.date = an.used
    LEFT JOIN price_near bn ON bn.product_code = s.product_code AND bn.fiscal_year = s.fiscal_year
    LEFT JOIN price p ON p.product_code = bn.product_code AND p.fiscal_year = bn.used
    LEFT JOIN pre_near cn ON cn.customer_code = s.customer_code AND cn.fiscal_year = s.fiscal_year
    LEFT JOIN pre ON pre.customer_code = cn.customer_code AND pre.fiscal_year = cn.used
    LEFT JOIN unit_cost_near dn ON dn.product_code = s.product_code AND dn.fiscal_year = s.fiscal_year
    LEFT JOIN unit_cost uc ON uc.product_code = dn.product_code AND uc.fiscal_year = dn.used
    LEFT JOIN dim_customer c ON c.customer_code = s.customer_code
    LEFT JOIN freight_near fn ON fn.market = c.market AND fn.fiscal_year = s.fiscal_year
    LEFT JOIN freight f ON f.market = fn.market AND f.fiscal_year = fn.used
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
    SELECT taken, date, fiscal_year, product_code, customer_code, sold_quantity, gross_sales,
           net_invoice_sales, net_sales, cost_of_goods,
           (net_sales - cost_of_goods) / NULLIF(net_sales, 0) * 100 AS gross_margin_pct,
           net_sales - cost_of_goods AS net_profit
    FROM steps2
)
SELECT d.category, pnl.fiscal_year, coalesce(sum(net_profit) FILTER (NOT taken), 0) AS net_profit,
       coalesce(sum(net_profit) FILTER (taken), 0) AS estimated_net_profit,
       count(*) FILTER (taken AND net_profit IS NOT NULL) AS estimated_rows,
       count(*) FILTER (net_profit IS NULL) AS unresolved_rows
FROM pnl LEFT JOIN dim_product d ON d.product_code = pnl.product_code
WHERE d.category IS NOT NULL AND pnl.fiscal_year IS NOT NULL
GROUP BY ALL
