-- distinct_counts: DuckDB statement of the expected result over the input tables.
SELECT 'dim_customer' AS table_name, 'customer_code' AS column_name, count(DISTINCT customer_code) AS distinct_values FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer' AS column_name, count(DISTINCT customer) AS distinct_values FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'market' AS column_name, count(DISTINCT market) AS distinct_values FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'platform' AS column_name, count(DISTINCT platform) AS distinct_values FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'channel' AS column_name, count(DISTINCT channel) AS distinct_values FROM dim_customer
UNION ALL
SELECT 'dim_market' AS table_name, 'market' AS column_name, count(DISTINCT market) AS distinct_values FROM dim_market
UNION ALL
SELECT 'dim_market' AS table_name, 'sub_zone' AS column_name, count(DISTINCT sub_zone) AS distinct_values FROM dim_market
UNION ALL
SELECT 'dim_market' AS table_name, 'region' AS column_name, count(DISTINCT region) AS distinct_values FROM dim_market
UNION ALL
SELECT 'dim_product' AS table_name, 'product_code' AS column_name, count(DISTINCT product_code) AS distinct_values FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'division' AS column_name, count(DISTINCT division) AS distinct_values FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'segment' AS column_name, count(DISTINCT segment) AS distinct_values FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'category' AS column_name, count(DISTINCT category) AS distinct_values FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'product' AS column_name, count(DISTINCT product) AS distinct_values FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'variant' AS column_name, count(DISTINCT variant) AS distinct_values FROM dim_product
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'date' AS column_name, count(DISTINCT date) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'product_code' AS column_name, count(DISTINCT product_code) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_code' AS column_name, count(DISTINCT customer_code) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'sold_quantity' AS column_name, count(DISTINCT sold_quantity) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'product' AS column_name, count(DISTINCT product) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_name' AS column_name, count(DISTINCT customer_name) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'division' AS column_name, count(DISTINCT division) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'category' AS column_name, count(DISTINCT category) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'market' AS column_name, count(DISTINCT market) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'platform' AS column_name, count(DISTINCT platform) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'channel' AS column_name, count(DISTINCT channel) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'ingested_at' AS column_name, count(DISTINCT ingested_at) AS distinct_values FROM fact_sales_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'date' AS column_name, count(DISTINCT date) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'product_code' AS column_name, count(DISTINCT product_code) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_code' AS column_name, count(DISTINCT customer_code) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'forecast_quantity' AS column_name, count(DISTINCT forecast_quantity) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'product' AS column_name, count(DISTINCT product) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_name' AS column_name, count(DISTINCT customer_name) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'division' AS column_name, count(DISTINCT division) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'category' AS column_name, count(DISTINCT category) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'market' AS column_name, count(DISTINCT market) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'platform' AS column_name, count(DISTINCT platform) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'channel' AS column_name, count(DISTINCT channel) AS distinct_values FROM fact_forecast_monthly
UNION ALL
SELECT 'gross_price' AS table_name, 'product_code' AS column_name, count(DISTINCT product_code) AS distinct_values FROM gross_price
UNION ALL
SELECT 'gross_price' AS table_name, 'fiscal_year' AS column_name, count(DISTINCT fiscal_year) AS distinct_values FROM gross_price
UNION ALL
SELECT 'gross_price' AS table_name, 'gross_price' AS column_name, count(DISTINCT gross_price) AS distinct_values FROM gross_price
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'product_code' AS column_name, count(DISTINCT product_code) AS distinct_values FROM manufacturing_cost
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'cost_year' AS column_name, count(DISTINCT cost_year) AS distinct_values FROM manufacturing_cost
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'manufacturing_cost' AS column_name, count(DISTINCT manufacturing_cost) AS distinct_values FROM manufacturing_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'market' AS column_name, count(DISTINCT market) AS distinct_values FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'fiscal_year' AS column_name, count(DISTINCT fiscal_year) AS distinct_values FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'freight_pct' AS column_name, count(DISTINCT freight_pct) AS distinct_values FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'other_cost_pct' AS column_name, count(DISTINCT other_cost_pct) AS distinct_values FROM freight_cost
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'customer_code' AS column_name, count(DISTINCT customer_code) AS distinct_values FROM pre_invoice_deductions
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'fiscal_year' AS column_name, count(DISTINCT fiscal_year) AS distinct_values FROM pre_invoice_deductions
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'pre_invoice_discount_pct' AS column_name, count(DISTINCT pre_invoice_discount_pct) AS distinct_values FROM pre_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'customer_code' AS column_name, count(DISTINCT customer_code) AS distinct_values FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'product_code' AS column_name, count(DISTINCT product_code) AS distinct_values FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'date' AS column_name, count(DISTINCT date) AS distinct_values FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'discounts_pct' AS column_name, count(DISTINCT discounts_pct) AS distinct_values FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'other_deductions_pct' AS column_name, count(DISTINCT other_deductions_pct) AS distinct_values FROM post_invoice_deductions
