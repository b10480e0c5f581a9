WITH active AS (
    SELECT DISTINCT store_token, transaction_time::DATE AS t_date
    FROM fact_sales
    WHERE transaction_time IS NOT NULL
)
SELECT transaction_date,
       count(DISTINCT store_token) FILTER (t_date = transaction_date) AS active_stores,
       count(DISTINCT store_token) FILTER (t_date > transaction_date - 7) AS active_7_days,
       count(DISTINCT store_token) AS active_40_days,
       count(DISTINCT store_token) FILTER (last_day(t_date) = last_day(transaction_date))
           AS active_month_to_date
FROM (SELECT DISTINCT t_date AS transaction_date FROM active)
JOIN active ON t_date BETWEEN transaction_date - 39 AND transaction_date
GROUP BY transaction_date
