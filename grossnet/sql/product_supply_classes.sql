-- product_supply_classes: DuckDB statement of the expected result over the input tables.
WITH latest AS (SELECT date_trunc('month', max(date)) AS month FROM fact_sales_monthly),
current AS (
    SELECT date, product_code, customer_code, sold_quantity FROM fact_sales_monthly, latest
    WHERE date >= latest.month - INTERVAL 11 MONTH AND product_code IS NOT NULL AND customer_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, product_code, customer_code
                               ORDER BY ingested_at DESC, sold_quantity DESC NULLS LAST) = 1
), price AS (
    SELECT product_code, fiscal_year, CAST(max(gross_price) AS DOUBLE) AS price FROM gross_price GROUP BY ALL
), sold AS (
    SELECT c.*, c.sold_quantity * p.price AS gross FROM current c LEFT JOIN price p ON p.product_code = c.product_code
     AND p.fiscal_year = year(c.date) + CASE WHEN month(c.date) >= 9 THEN 1 ELSE 0 END
), months AS (
    SELECT CAST(month - INTERVAL (i) MONTH AS DATE) AS month FROM latest, range(12) r(i)
), grid AS (
    SELECT p.product_code, m.month, coalesce(sum(s.sold_quantity), 0) AS units
    FROM (SELECT DISTINCT product_code FROM sold) p CROSS JOIN months m
    LEFT JOIN sold s ON s.product_code = p.product_code AND date_trunc('month', s.date) = m.month GROUP BY ALL
), variation AS (
    SELECT product_code, CASE WHEN avg(units) > 0 THEN round(stddev_pop(units) / avg(units), 4) END AS variation FROM grid GROUP BY ALL
), products AS (
    SELECT product_code, coalesce(sum(gross), 0) AS gross_sales FROM sold GROUP BY ALL
), shares AS (
    SELECT product_code, sum(gross_sales) OVER w / sum(gross_sales) OVER () * 100 AS share,
           (sum(gross_sales) OVER w - gross_sales) / sum(gross_sales) OVER () * 100 AS before
    FROM products WHERE gross_sales > 0 WINDOW w AS (ORDER BY gross_sales DESC, product_code)
)
SELECT p.product_code, p.gross_sales, s.share AS cumulative_share_pct,
       CASE WHEN s.before < 80 THEN 'A' WHEN s.before < 95 THEN 'B' ELSE 'C' END AS value_class, v.variation,
       CASE WHEN v.variation <= 0.5 THEN 'X' WHEN v.variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM products p LEFT JOIN shares s USING (product_code) JOIN variation v USING (product_code)
