WITH sales AS (
    SELECT store_token, transaction_time::DATE AS t_date,
           dense_rank() OVER (ORDER BY transaction_time::DATE DESC) <= 40 AS is_recent
    FROM fact_sales
    WHERE transaction_time IS NOT NULL
)
SELECT store_token, store_group, store_name, count(t_date) AS sale_count,
       max(t_date) AS last_sale_date, DATE '2025-11-29' - max(t_date) AS silent_days
FROM dim_stores LEFT JOIN sales USING (store_token)
GROUP BY store_token, store_group, store_name
HAVING count(*) FILTER (is_recent) = 0
