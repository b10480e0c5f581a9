SELECT transaction_id, count(DISTINCT store_token) AS store_count,
       min(store_token) AS first_store, sum(amount) AS total_amount,
       count(DISTINCT (receipt_token, transaction_time, amount)) = 1 AS is_copy
FROM fact_sales
GROUP BY transaction_id
HAVING store_count > 1
