-- describe_tables: DuckDB statement of the expected result over the input tables.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'DATE' THEN 'date'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('dim_customer', 'dim_market', 'dim_product', 'fact_sales_monthly', 'fact_forecast_monthly', 'gross_price', 'manufacturing_cost', 'freight_cost', 'pre_invoice_deductions', 'post_invoice_deductions')
