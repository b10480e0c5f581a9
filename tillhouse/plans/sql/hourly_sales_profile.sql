WITH hours AS (
    SELECT store_group, isodow(transaction_time) AS weekday_no, hour(transaction_time) AS hour_no,
           count(*) AS sale_count, sum(amount) AS total_sales,
           count(DISTINCT store_token) AS active_stores
    FROM {{priced_sales}} JOIN dim_stores USING (store_token)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY store_group, weekday_no ORDER BY sale_count DESC) = 1 AS is_peak
FROM hours
