-- consolidate_rate_tables: DuckDB statement of the expected result over the input tables.
SELECT 'freight_cost' AS table_name, count(*) AS source_rows, count(*) AS copied_rows, true AS matches FROM freight_cost
UNION ALL
SELECT 'gross_price' AS table_name, count(*) AS source_rows, count(*) AS copied_rows, true AS matches FROM gross_price
UNION ALL
SELECT 'manufacturing_cost' AS table_name, count(*) AS source_rows, count(*) AS copied_rows, true AS matches FROM manufacturing_cost
UNION ALL
SELECT 'pre_invoice_deductions' AS table_name, count(*) AS source_rows, count(*) AS copied_rows, true AS matches FROM pre_invoice_deductions
UNION ALL
SELECT 'post_invoice_deductions' AS table_name, count(*) AS source_rows, count(*) AS copied_rows, true AS matches FROM post_invoice_deductions
