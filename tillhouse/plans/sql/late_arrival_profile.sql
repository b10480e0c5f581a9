SELECT store_token, count(*) AS sale_count,
       count(*) FILTER (days < 0) AS early_sales,
       count(*) FILTER (days = 0) AS same_day_sales,
       count(*) FILTER (days BETWEEN 1 AND 7) AS within_week_sales,
       count(*) FILTER (days > 7) AS later_sales,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_lag,
       list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_lag,
       max(days) AS max_lag
FROM (SELECT store_token, batch_date - transaction_time::DATE AS days FROM fact_sales)
WHERE days IS NOT NULL
GROUP BY store_token
