SELECT store_token, user_role,
       count(*) AS sale_count,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS gross_sales,
       count(*) FILTER (amount < 0) AS refund_count,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS refund_total,
       count(*) / sum(count(*)) OVER (PARTITION BY store_token) AS role_share
FROM fact_sales
GROUP BY store_token, user_role
