-- quarantined_rows: DuckDB statement of the expected result over the input tables.
SELECT 'dim_customer' AS table_name, 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS raw_value FROM dim_customer WHERE (customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647))
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS raw_value FROM fact_sales_monthly WHERE (customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647))
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'sold_quantity' AS column_name, CAST(sold_quantity AS VARCHAR) AS raw_value FROM fact_sales_monthly WHERE (sold_quantity IS NOT NULL AND (sold_quantity < -32768 OR sold_quantity > 32767))
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS raw_value FROM fact_forecast_monthly WHERE (customer_code IS NOT NULL AND (customer_code < -2147483648 OR customer_code > 2147483647))
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'forecast_quantity' AS column_name, CAST(forecast_quantity AS VARCHAR) AS raw_value FROM fact_forecast_monthly WHERE (forecast_quantity IS NOT NULL AND (forecast_quantity < -32768 OR forecast_quantity > 32767))
UNION ALL
SELECT 'gross_price' AS table_name, 'fiscal_year' AS column_name, CAST(fiscal_year AS VARCHAR) AS raw_value FROM gross_price WHERE (fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767))
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'cost_year' AS column_name, CAST(cost_year AS VARCHAR) AS raw_value FROM manufacturing_cost WHERE (cost_year IS NOT NULL AND (cost_year < -32768 OR cost_year > 32767))
UNION ALL
SELECT 'freight_cost' AS table_name, 'fiscal_year' AS column_name, CAST(fiscal_year AS VARCHAR) AS raw_value FROM freight_cost WHERE (fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767))
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS raw_value FROM pre_invoice_deductions WHERE (customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL))
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'fiscal_year' AS column_name, CAST(fiscal_year AS VARCHAR) AS raw_value FROM pre_invoice_deductions WHERE (fiscal_year IS NOT NULL AND (fiscal_year < -32768 OR fiscal_year > 32767))
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS raw_value FROM post_invoice_deductions WHERE (customer_code IS NOT NULL AND (NOT regexp_full_match(regexp_replace(customer_code, '^\s+|\s+$', '', 'g'), '-?[0-9]+') OR TRY_CAST(regexp_replace(customer_code, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL))
