SELECT store_token, transaction_id, transaction_time::DATE AS t_date, amount,
       store_group, store_name
FROM fact_sales JOIN dim_stores USING (store_token)
