SELECT DATE '2025-11-29' AS snapshot_date, t_date, rnk, total, store_token, store_name
FROM {{ranked_store_days}}
WHERE rnk <= 5
