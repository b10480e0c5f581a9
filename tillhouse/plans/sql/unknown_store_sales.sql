SELECT store_token, count(*) AS sale_count, sum(amount) AS total_amount,
       min(transaction_time) AS first_sale, max(transaction_time) AS last_sale,
       store_token IN (SELECT store_token FROM {{accepted_stores}}) AS announced
FROM fact_sales ANTI JOIN dim_stores USING (store_token)
GROUP BY store_token
