-- column_sizes: DuckDB statement of the expected result over the input tables.
SELECT 'dim_customer' AS table_name, 'customer_code' AS column_name, CAST(count(customer_code) * 8 AS BIGINT) AS bytes FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer' AS column_name, CAST(coalesce(sum(strlen(customer)), 0) AS BIGINT) AS bytes FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'market' AS column_name, CAST(coalesce(sum(strlen(market)), 0) AS BIGINT) AS bytes FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'platform' AS column_name, CAST(coalesce(sum(strlen(platform)), 0) AS BIGINT) AS bytes FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'channel' AS column_name, CAST(coalesce(sum(strlen(channel)), 0) AS BIGINT) AS bytes FROM dim_customer
UNION ALL
SELECT 'dim_market' AS table_name, 'market' AS column_name, CAST(coalesce(sum(strlen(market)), 0) AS BIGINT) AS bytes FROM dim_market
UNION ALL
SELECT 'dim_market' AS table_name, 'sub_zone' AS column_name, CAST(coalesce(sum(strlen(sub_zone)), 0) AS BIGINT) AS bytes FROM dim_market
UNION ALL
SELECT 'dim_market' AS table_name, 'region' AS column_name, CAST(coalesce(sum(strlen(region)), 0) AS BIGINT) AS bytes FROM dim_market
UNION ALL
SELECT 'dim_product' AS table_name, 'product_code' AS column_name, CAST(coalesce(sum(strlen(product_code)), 0) AS BIGINT) AS bytes FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'division' AS column_name, CAST(coalesce(sum(strlen(division)), 0) AS BIGINT) AS bytes FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'segment' AS column_name, CAST(coalesce(sum(strlen(segment)), 0) AS BIGINT) AS bytes FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'category' AS column_name, CAST(coalesce(sum(strlen(category)), 0) AS BIGINT) AS bytes FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'product' AS column_name, CAST(coalesce(sum(strlen(product)), 0) AS BIGINT) AS bytes FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'variant' AS column_name, CAST(coalesce(sum(strlen(variant)), 0) AS BIGINT) AS bytes FROM dim_product
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'date' AS column_name, CAST(count(date) * 4 AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'product_code' AS column_name, CAST(coalesce(sum(strlen(product_code)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_code' AS column_name, CAST(count(customer_code) * 8 AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'sold_quantity' AS column_name, CAST(count(sold_quantity) * 4 AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'product' AS column_name, CAST(coalesce(sum(strlen(product)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'customer_name' AS column_name, CAST(coalesce(sum(strlen(customer_name)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'division' AS column_name, CAST(coalesce(sum(strlen(division)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'category' AS column_name, CAST(coalesce(sum(strlen(category)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'market' AS column_name, CAST(coalesce(sum(strlen(market)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'platform' AS column_name, CAST(coalesce(sum(strlen(platform)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'channel' AS column_name, CAST(coalesce(sum(strlen(channel)), 0) AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_sales_monthly' AS table_name, 'ingested_at' AS column_name, CAST(count(ingested_at) * 8 AS BIGINT) AS bytes FROM fact_sales_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'date' AS column_name, CAST(count(date) * 4 AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'product_code' AS column_name, CAST(coalesce(sum(strlen(product_code)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_code' AS column_name, CAST(count(customer_code) * 8 AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'forecast_quantity' AS column_name, CAST(count(forecast_quantity) * 4 AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'product' AS column_name, CAST(coalesce(sum(strlen(product)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'customer_name' AS column_name, CAST(coalesce(sum(strlen(customer_name)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'division' AS column_name, CAST(coalesce(sum(strlen(division)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'category' AS column_name, CAST(coalesce(sum(strlen(category)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'market' AS column_name, CAST(coalesce(sum(strlen(market)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'platform' AS column_name, CAST(coalesce(sum(strlen(platform)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'fact_forecast_monthly' AS table_name, 'channel' AS column_name, CAST(coalesce(sum(strlen(channel)), 0) AS BIGINT) AS bytes FROM fact_forecast_monthly
UNION ALL
SELECT 'gross_price' AS table_name, 'product_code' AS column_name, CAST(coalesce(sum(strlen(product_code)), 0) AS BIGINT) AS bytes FROM gross_price
UNION ALL
SELECT 'gross_price' AS table_name, 'fiscal_year' AS column_name, CAST(count(fiscal_year) * 4 AS BIGINT) AS bytes FROM gross_price
UNION ALL
SELECT 'gross_price' AS table_name, 'gross_price' AS column_name, CAST(count(gross_price) * 8 AS BIGINT) AS bytes FROM gross_price
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'product_code' AS column_name, CAST(coalesce(sum(strlen(product_code)), 0) AS BIGINT) AS bytes FROM manufacturing_cost
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'cost_year' AS column_name, CAST(count(cost_year) * 4 AS BIGINT) AS bytes FROM manufacturing_cost
UNION ALL
SELECT 'manufacturing_cost' AS table_name, 'manufacturing_cost' AS column_name, CAST(count(manufacturing_cost) * 8 AS BIGINT) AS bytes FROM manufacturing_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'market' AS column_name, CAST(coalesce(sum(strlen(market)), 0) AS BIGINT) AS bytes FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'fiscal_year' AS column_name, CAST(count(fiscal_year) * 4 AS BIGINT) AS bytes FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'freight_pct' AS column_name, CAST(count(freight_pct) * 8 AS BIGINT) AS bytes FROM freight_cost
UNION ALL
SELECT 'freight_cost' AS table_name, 'other_cost_pct' AS column_name, CAST(count(other_cost_pct) * 8 AS BIGINT) AS bytes FROM freight_cost
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'customer_code' AS column_name, CAST(coalesce(sum(strlen(customer_code)), 0) AS BIGINT) AS bytes FROM pre_invoice_deductions
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'fiscal_year' AS column_name, CAST(count(fiscal_year) * 4 AS BIGINT) AS bytes FROM pre_invoice_deductions
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, 'pre_invoice_discount_pct' AS column_name, CAST(count(pre_invoice_discount_pct) * 8 AS BIGINT) AS bytes FROM pre_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'customer_code' AS column_name, CAST(coalesce(sum(strlen(customer_code)), 0) AS BIGINT) AS bytes FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'product_code' AS column_name, CAST(coalesce(sum(strlen(product_code)), 0) AS BIGINT) AS bytes FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'date' AS column_name, CAST(count(date) * 4 AS BIGINT) AS bytes FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'discounts_pct' AS column_name, CAST(count(discounts_pct) * 8 AS BIGINT) AS bytes FROM post_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, 'other_deductions_pct' AS column_name, CAST(count(other_deductions_pct) * 8 AS BIGINT) AS bytes FROM post_invoice_deductions
