-- denormalised_attribute_mismatch: DuckDB statement of the expected result over the input tables.
SELECT 'fact_sales_monthly' AS table_name, 'product' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.product IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code AND lower(regexp_replace(d.product, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.product, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_sales_monthly f
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'division' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.division IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.division IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code AND lower(regexp_replace(d.division, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.division, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_sales_monthly f
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'category' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.category IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.category IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code AND lower(regexp_replace(d.category, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.category, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_sales_monthly f
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_name' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.customer_name IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.customer_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.customer, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.customer_name, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_sales_monthly f
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'market' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.market IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.market IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.market, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.market, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_sales_monthly f
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'platform' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.platform IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.platform IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.platform, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.platform, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_sales_monthly f
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'channel' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.channel IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.channel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.channel, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.channel, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_sales_monthly f
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'product' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.product IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code AND lower(regexp_replace(d.product, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.product, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_forecast_monthly f
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'division' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.division IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.division IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code AND lower(regexp_replace(d.division, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.division, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_forecast_monthly f
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'category' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.category IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code) AND f.category IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = f.product_code AND lower(regexp_replace(d.category, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.category, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_forecast_monthly f
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_name' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.customer_name IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.customer_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.customer, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.customer_name, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_forecast_monthly f
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'market' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.market IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.market IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.market, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.market, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_forecast_monthly f
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'platform' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.platform IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.platform IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.platform, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.platform, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_forecast_monthly f
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'channel' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code)) AS unmatched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.channel IS NULL) AS fact_null,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code) AND f.channel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = f.customer_code AND lower(regexp_replace(d.channel, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.channel, '^\s+|\s+$', '', 'g')))) AS mismatched
FROM fact_forecast_monthly f
