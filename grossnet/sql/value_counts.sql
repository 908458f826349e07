-- value_counts: DuckDB statement of the expected result over the input tables.
WITH counts AS (
SELECT 'dim_customer' AS table_name, 'customer' AS column_name, CAST(customer AS VARCHAR) AS value, count(*) AS rows FROM dim_customer WHERE customer IS NOT NULL GROUP BY customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'market' AS column_name, CAST(market AS VARCHAR) AS value, count(*) AS rows FROM dim_customer WHERE market IS NOT NULL GROUP BY market
UNION ALL
SELECT 'dim_customer' AS table_name, 'platform' AS column_name, CAST(platform AS VARCHAR) AS value, count(*) AS rows FROM dim_customer WHERE platform IS NOT NULL GROUP BY platform
UNION ALL
SELECT 'dim_customer' AS table_name, 'channel' AS column_name, CAST(channel AS VARCHAR) AS value, count(*) AS rows FROM dim_customer WHERE channel IS NOT NULL GROUP BY channel
UNION ALL
SELECT 'dim_market' AS table_name, 'market' AS column_name, CAST(market AS VARCHAR) AS value, count(*) AS rows FROM dim_market WHERE market IS NOT NULL GROUP BY market
UNION ALL
SELECT 'dim_market' AS table_name, 'sub_zone' AS column_name, CAST(sub_zone AS VARCHAR) AS value, count(*) AS rows FROM dim_market WHERE sub_zone IS NOT NULL GROUP BY sub_zone
UNION ALL
SELECT 'dim_market' AS table_name, 'region' AS column_name, CAST(region AS VARCHAR) AS value, count(*) AS rows FROM dim_market WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'dim_product' AS table_name, 'product_code' AS column_name, CAST(product_code AS VARCHAR) AS value, count(*) AS rows FROM dim_product WHERE product_code IS NOT NULL GROUP BY product_code
UNION ALL
SELECT 'dim_product' AS table_name, 'division' AS column_name, CAST(division AS VARCHAR) AS value, count(*) AS rows FROM dim_product WHERE division IS NOT NULL GROUP BY division
UNION ALL
SELECT 'dim_product' AS table_name, 'segment' AS column_name, CAST(segment AS VARCHAR) AS value, count(*) AS rows FROM dim_product WHERE segment IS NOT NULL GROUP BY segment
UNION ALL
SELECT 'dim_product' AS table_name, 'category' AS column_name, CAST(category AS VARCHAR) AS value, count(*) AS rows FROM dim_product WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'dim_product' AS table_name, 'product' AS column_name, CAST(product AS VARCHAR) AS value, count(*) AS rows FROM dim_product WHERE product IS NOT NULL GROUP BY product
UNION ALL
SELECT 'dim_product' AS table_name, 'variant' AS column_name, CAST(variant AS VARCHAR) AS value, count(*) AS rows FROM dim_product WHERE variant IS NOT NULL GROUP BY variant
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'product_code' AS column_name, CAST(product_code AS VARCHAR) AS value, count(*) AS rows FROM fact_sales_monthly WHERE product_code IS NOT NULL GROUP BY product_code
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS value, count(*) AS rows FROM fact_sales_monthly WHERE customer_code IS NOT NULL GROUP BY customer_code
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'product_code' AS column_name, CAST(product_code AS VARCHAR) AS value, count(*) AS rows FROM fact_forecast_monthly WHERE product_code IS NOT NULL GROUP BY product_code
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS value, count(*) AS rows FROM fact_forecast_monthly WHERE customer_code IS NOT NULL GROUP BY customer_code
)
SELECT table_name, column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY rows DESC, value COLLATE C) AS INTEGER) AS rank_in_column
FROM counts
