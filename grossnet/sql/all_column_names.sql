-- all_column_names: DuckDB statement of the expected result over the input tables.
SELECT column_name, CAST(count(DISTINCT table_name) AS INTEGER) AS tables
FROM information_schema.columns
WHERE table_name IN ('dim_customer', 'dim_market', 'dim_product', 'fact_sales_monthly',
                     'fact_forecast_monthly', 'gross_price', 'manufacturing_cost', 'freight_cost',
                     'pre_invoice_deductions', 'post_invoice_deductions')
GROUP BY column_name
