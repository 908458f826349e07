-- duplicate_keys: DuckDB statement of the expected result over the input tables.
SELECT 'dim_customer' AS table_name, CAST(customer_code AS VARCHAR) AS key_value, count(*) AS rows FROM dim_customer WHERE customer_code IS NOT NULL GROUP BY customer_code HAVING count(*) > 1
UNION ALL SELECT 'dim_market', market, count(*) FROM dim_market WHERE market IS NOT NULL GROUP BY market HAVING count(*) > 1
UNION ALL SELECT 'dim_product', product_code, count(*) FROM dim_product WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) > 1
UNION ALL SELECT 'gross_price', product_code || '|' || CAST(fiscal_year AS VARCHAR), count(*) FROM gross_price WHERE product_code IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY product_code, fiscal_year HAVING count(*) > 1
UNION ALL SELECT 'manufacturing_cost', product_code || '|' || CAST(cost_year AS VARCHAR), count(*) FROM manufacturing_cost WHERE product_code IS NOT NULL AND cost_year IS NOT NULL GROUP BY product_code, cost_year HAVING count(*) > 1
UNION ALL SELECT 'freight_cost', market || '|' || CAST(fiscal_year AS VARCHAR), count(*) FROM freight_cost WHERE market IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY market, fiscal_year HAVING count(*) > 1
UNION ALL SELECT 'pre_invoice_deductions', customer_code || '|' || CAST(fiscal_year AS VARCHAR), count(*) FROM pre_invoice_deductions WHERE customer_code IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY customer_code, fiscal_year HAVING count(*) > 1
UNION ALL SELECT 'post_invoice_deductions', customer_code || '|' || product_code || '|' || CAST(date AS VARCHAR), count(*) FROM post_invoice_deductions WHERE customer_code IS NOT NULL AND product_code IS NOT NULL AND date IS NOT NULL GROUP BY customer_code, product_code, date HAVING count(*) > 1
UNION ALL SELECT 'fact_sales_monthly', CAST(customer_code AS VARCHAR) || '|' || product_code || '|' || CAST(date AS VARCHAR), count(*) FROM fact_sales_monthly WHERE customer_code IS NOT NULL AND product_code IS NOT NULL AND date IS NOT NULL GROUP BY customer_code, product_code, date HAVING count(*) > 1
UNION ALL SELECT 'fact_forecast_monthly', CAST(customer_code AS VARCHAR) || '|' || product_code || '|' || CAST(date AS VARCHAR), count(*) FROM fact_forecast_monthly WHERE customer_code IS NOT NULL AND product_code IS NOT NULL AND date IS NOT NULL GROUP BY customer_code, product_code, date HAVING count(*) > 1
