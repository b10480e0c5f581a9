WITH totals AS (
    SELECT transaction_time::DATE AS transaction_date,
           count(DISTINCT store_token) AS active_stores,
           count(amount) AS priced_count,
           sum(amount) AS total_sales
    FROM fact_sales
    GROUP BY ALL
)
SELECT transaction_date, active_stores, total_sales, avg_sales,
       sum(total_sales) OVER (PARTITION BY last_day(transaction_date) ORDER BY transaction_date)
           AS mtd_sales_accumulated
FROM {{exact_means}}
