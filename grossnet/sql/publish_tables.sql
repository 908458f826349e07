-- publish_tables: DuckDB statement of the expected result over the input tables.
SELECT 'dim_customer' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM dim_customer
UNION ALL
SELECT 'dim_market' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM dim_market
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM dim_product
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM fact_sales_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM fact_forecast_monthly
UNION ALL
SELECT 'gross_price' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM gross_price
UNION ALL
SELECT 'manufacturing_cost' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM manufacturing_cost
UNION ALL
SELECT 'freight_cost' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM freight_cost
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM pre_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_schema, true AS same_rows FROM post_invoice_deductions
