-- fiscal_calendar: DuckDB statement of the expected result over the input tables.
SELECT date, CAST(month(date) AS INTEGER) AS month_number,
       CAST(CASE WHEN month(date) >= 9 THEN date + INTERVAL 4 MONTH ELSE date END AS DATE) AS fiscal_date,
       CAST(year(CASE WHEN month(date) >= 9 THEN date + INTERVAL 4 MONTH ELSE date END) AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT date FROM fact_sales_monthly WHERE date IS NOT NULL)
