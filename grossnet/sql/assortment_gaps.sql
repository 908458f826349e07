-- assortment_gaps: DuckDB statement of the expected result over the input tables.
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
), home AS (
    SELECT c.customer_code, m.region FROM (SELECT customer_code, min(market) AS market FROM dim_customer GROUP BY ALL) c
    JOIN dim_market m USING (market) WHERE m.region IS NOT NULL
), bought AS (
    SELECT s.customer_code, h.region, s.product_code, sum(gross) AS gross FROM sold s JOIN home h USING (customer_code)
    GROUP BY ALL HAVING sum(sold_quantity) > 0
), products AS (
    SELECT region, product_code, count(*) AS peers, round(median(gross), 2) AS typical_gross_sales FROM bought GROUP BY ALL
)
SELECT c.customer_code, CAST(row_number() OVER (PARTITION BY c.customer_code
           ORDER BY peers DESC, typical_gross_sales DESC NULLS LAST, p.product_code) AS INTEGER) AS position,
       p.product_code, peers, typical_gross_sales
FROM (SELECT DISTINCT customer_code, region FROM bought) c JOIN products p USING (region)
WHERE NOT EXISTS (FROM bought b WHERE b.customer_code = c.customer_code AND b.product_code = p.product_code)
QUALIFY position <= 10
