-- column_ranges: DuckDB statement of the expected result over the input tables.
SELECT 'dim_customer' AS table_name, 'customer_code' AS column_name, CAST(min(customer_code) AS VARCHAR) AS min_value, CAST(max(customer_code) AS VARCHAR) AS max_value, coalesce(min(customer_code) >= -32768 AND max(customer_code) <= 32767, false) AS fits_smallint FROM dim_customer
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'date' AS column_name, CAST(min(date) AS VARCHAR) AS min_value, CAST(max(date) AS VARCHAR) AS max_value, false AS fits_smallint FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_code' AS column_name, CAST(min(customer_code) AS VARCHAR) AS min_value, CAST(max(customer_code) AS VARCHAR) AS max_value, coalesce(min(customer_code) >= -32768 AND max(customer_code) <= 32767, false) AS fits_smallint FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'sold_quantity' AS column_name, CAST(min(sold_quantity) AS VARCHAR) AS min_value, CAST(max(sold_quantity) AS VARCHAR) AS max_value, coalesce(min(sold_quantity) >= -32768 AND max(sold_quantity) <= 32767, false) AS fits_smallint FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'ingested_at' AS column_name, CAST(CAST(min(ingested_at) AS TIMESTAMP) AS VARCHAR) AS min_value, CAST(CAST(max(ingested_at) AS TIMESTAMP) AS VARCHAR) AS max_value, false AS fits_smallint FROM fact_sales_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'date' AS column_name, CAST(min(date) AS VARCHAR) AS min_value, CAST(max(date) AS VARCHAR) AS max_value, false AS fits_smallint FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_code' AS column_name, CAST(min(customer_code) AS VARCHAR) AS min_value, CAST(max(customer_code) AS VARCHAR) AS max_value, coalesce(min(customer_code) >= -32768 AND max(customer_code) <= 32767, false) AS fits_smallint FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'forecast_quantity' AS column_name, CAST(min(forecast_quantity) AS VARCHAR) AS min_value, CAST(max(forecast_quantity) AS VARCHAR) AS max_value, coalesce(min(forecast_quantity) >= -32768 AND max(forecast_quantity) <= 32767, false) AS fits_smallint FROM fact_forecast_monthly
UNION ALL
SELECT 'gross_price' AS table_name, 'fiscal_year' AS column_name, CAST(min(fiscal_year) AS VARCHAR) AS min_value, CAST(max(fiscal_year) AS VARCHAR) AS max_value, coalesce(min(fiscal_year) >= -32768 AND max(fiscal_year) <= 32767, false) AS fits_smallint FROM gross_price
UNION ALL
SELECT 'gross_price' AS table_name, 'gross_price' AS column_name, CAST(min(gross_price) AS VARCHAR) AS min_value, CAST(max(gross_price) AS VARCHAR) AS max_value, false AS fits_smallint FROM gross_price
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'cost_year' AS column_name, CAST(min(cost_year) AS VARCHAR) AS min_value, CAST(max(cost_year) AS VARCHAR) AS max_value, coalesce(min(cost_year) >= -32768 AND max(cost_year) <= 32767, false) AS fits_smallint FROM manufacturing_cost
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'manufacturing_cost' AS column_name, CAST(min(manufacturing_cost) AS VARCHAR) AS min_value, CAST(max(manufacturing_cost) AS VARCHAR) AS max_value, false AS fits_smallint FROM manufacturing_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'fiscal_year' AS column_name, CAST(min(fiscal_year) AS VARCHAR) AS min_value, CAST(max(fiscal_year) AS VARCHAR) AS max_value, coalesce(min(fiscal_year) >= -32768 AND max(fiscal_year) <= 32767, false) AS fits_smallint FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'freight_pct' AS column_name, CAST(min(freight_pct) AS VARCHAR) AS min_value, CAST(max(freight_pct) AS VARCHAR) AS max_value, false AS fits_smallint FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'other_cost_pct' AS column_name, CAST(min(other_cost_pct) AS VARCHAR) AS min_value, CAST(max(other_cost_pct) AS VARCHAR) AS max_value, false AS fits_smallint FROM freight_cost
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'fiscal_year' AS column_name, CAST(min(fiscal_year) AS VARCHAR) AS min_value, CAST(max(fiscal_year) AS VARCHAR) AS max_value, coalesce(min(fiscal_year) >= -32768 AND max(fiscal_year) <= 32767, false) AS fits_smallint FROM pre_invoice_deductions
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'pre_invoice_discount_pct' AS column_name, CAST(min(pre_invoice_discount_pct) AS VARCHAR) AS min_value, CAST(max(pre_invoice_discount_pct) AS VARCHAR) AS max_value, false AS fits_smallint FROM pre_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'date' AS column_name, CAST(min(date) AS VARCHAR) AS min_value, CAST(max(date) AS VARCHAR) AS max_value, false AS fits_smallint FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'discounts_pct' AS column_name, CAST(min(discounts_pct) AS VARCHAR) AS min_value, CAST(max(discounts_pct) AS VARCHAR) AS max_value, false AS fits_smallint FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'other_deductions_pct' AS column_name, CAST(min(other_deductions_pct) AS VARCHAR) AS min_value, CAST(max(other_deductions_pct) AS VARCHAR) AS max_value, false AS fits_smallint FROM post_invoice_deductions
