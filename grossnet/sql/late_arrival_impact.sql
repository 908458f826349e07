-- late_arrival_impact: DuckDB statement of the expected result over the input tables.
WITH price AS (
    SELECT product_code, fiscal_year, CAST(gross_price AS DOUBLE) AS gross_price FROM gross_price
),
r AS (
    SELECT *, NOT (epoch_us(ingested_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC') <= 30 * 86400000000) AS late FROM fact_sales_monthly
    WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
),
fin AS (
    SELECT fiscal_year, category, coalesce(sum(gross_sales), 0) AS g, count(DISTINCT (date, product_code, customer_code)) FILTER (WHERE late) AS late_versions
    FROM (SELECT CAST(year(v.date) + CASE WHEN month(v.date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year, d.category,
           p.gross_price * CAST(v.sold_quantity AS DOUBLE) AS gross_sales, v.late, v.date, v.product_code, v.customer_code
    FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                                     ORDER BY ingested_at DESC, sold_quantity DESC NULLS LAST) AS rn
        FROM r) WHERE rn = 1) v
    LEFT JOIN price p ON p.product_code = v.product_code AND p.fiscal_year = CAST(year(v.date) + CASE WHEN month(v.date) >= 9 THEN 1 ELSE 0 END AS SMALLINT)
    LEFT JOIN dim_product d ON d.product_code = v.product_code
    WHERE d.category IS NOT NULL AND v.date IS NOT NULL) GROUP BY ALL
),
rep AS (
    SELECT fiscal_year, category, coalesce(sum(gross_sales), 0) AS g
    FROM (SELECT CAST(year(v.date) + CASE WHEN month(v.date) >= 9 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year, d.category,
           p.gross_price * CAST(v.sold_quantity AS DOUBLE) AS gross_sales, v.late
    FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                                     ORDER BY ingested_at DESC, sold_quantity DESC NULLS LAST) AS rn
        FROM (SELECT * FROM r WHERE NOT late)) WHERE rn = 1) v
    LEFT JOIN price p ON p.product_code = v.product_code AND p.fiscal_year = CAST(year(v.date) + CASE WHEN month(v.date) >= 9 THEN 1 ELSE 0 END AS SMALLINT)
    LEFT JOIN dim_product d ON d.product_code = v.product_code
    WHERE d.category IS NOT NULL AND v.date IS NOT NULL) GROUP BY ALL
)
SELECT coalesce(fin.fiscal_year, rep.fiscal_year) AS fiscal_year, coalesce(fin.category, rep.category) AS category,
       coalesce(rep.g, 0) AS reported_gross_sales, coalesce(fin.g, 0) AS final_gross_sales,
       coalesce(fin.g, 0) - coalesce(rep.g, 0) AS change,
       100 * (coalesce(fin.g, 0) - coalesce(rep.g, 0)) / NULLIF(coalesce(rep.g, 0), 0) AS change_pct,
       CAST(coalesce(fin.late_versions, 0) AS BIGINT) AS late_versions
FROM fin FULL OUTER JOIN rep ON fin.fiscal_year = rep.fiscal_year AND fin.category = rep.category
