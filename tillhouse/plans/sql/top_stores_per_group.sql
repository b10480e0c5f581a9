SELECT sales_month, store_token, store_group, store_name,
       dense_rank() OVER (PARTITION BY store_group, sales_month ORDER BY sum(amount) DESC) AS rnk,
       sum(amount) AS total,
       sum(sum(amount)) OVER (PARTITION BY store_group, sales_month) AS group_total
FROM {{priced_sales}} JOIN dim_stores USING (store_token)
GROUP BY sales_month, store_token, store_group, store_name
QUALIFY rnk <= 5
