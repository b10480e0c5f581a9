WITH loaded AS {{upsert_sales}}
SELECT * FROM (WITH fact_sales AS (FROM loaded) FROM {{report_daily_sales}})
