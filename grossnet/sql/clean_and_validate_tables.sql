-- clean_and_validate_tables: DuckDB statement of the expected result over the input tables.
SELECT 'dim_customer' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)))) AS rows_kept, count(*) FILTER (WHERE ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)))) AS rows_quarantined FROM dim_customer
UNION ALL
SELECT 'dim_market' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT false) AS rows_kept, count(*) FILTER (WHERE false) AS rows_quarantined FROM dim_market
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT false) AS rows_kept, count(*) FILTER (WHERE false) AS rows_quarantined FROM dim_product
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)) OR (sold_quantity IS NOT NULL AND (sold_quantity < -32768 OR sold_quantity > 32767)))) AS rows_kept, count(*) FILTER (WHERE ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)) OR (sold_quantity IS NOT NULL AND (sold_quantity < -32768 OR sold_quantity > 32767)))) AS rows_quarantined FROM fact_sales_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)) OR (forecast_quantity IS NOT NULL AND (forecast_quantity < -32768 OR forecast_quantity > 32767)))) AS rows_kept, count(*) FILTER (WHERE ((customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647)) OR (forecast_quantity IS NOT NULL AND (forecast_quantity < -32768 OR forecast_quantity > 32767)))) AS rows_quarantined FROM fact_forecast_monthly
UNION ALL
SELECT 'gross_price' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))) AS rows_kept, count(*) FILTER (WHERE ((fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))) AS rows_quarantined FROM gross_price
UNION ALL
SELECT 'manufacturing_cost' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((cost_year IS NOT NULL AND (cost_year < -32768 OR cost_year > 32767)))) AS rows_kept, count(*) FILTER (WHERE ((cost_year IS NOT NULL AND (cost_year < -32768 OR cost_year > 32767)))) AS rows_quarantined FROM manufacturing_cost
UNION ALL
SELECT 'freight_cost' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))) AS rows_kept, count(*) FILTER (WHERE ((fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))) AS rows_quarantined FROM freight_cost
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL)) OR (fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))) AS rows_kept, count(*) FILTER (WHERE ((customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL)) OR (fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767)))) AS rows_quarantined FROM pre_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT ((customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL)))) AS rows_kept, count(*) FILTER (WHERE ((customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL)))) AS rows_quarantined FROM post_invoice_deductions
