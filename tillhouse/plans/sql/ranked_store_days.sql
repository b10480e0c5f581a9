SELECT t_date, store_token, store_name, sum(amount) AS total,
       dense_rank() OVER (PARTITION BY t_date ORDER BY sum(amount) DESC NULLS FIRST) AS rnk
FROM {{join_sales_stores}}
GROUP BY t_date, store_token, store_name
