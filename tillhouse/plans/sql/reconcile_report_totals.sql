SELECT f.transaction_time::DATE AS t_date,
       coalesce(sum(amount), 0) AS total_sales,
       coalesce(sum(amount) FILTER (rnk <= 5), 0) AS top_sales,
       coalesce(sum(amount) FILTER (rnk > 5), 0) AS other_sales,
       coalesce(sum(amount) FILTER (rnk IS NULL), 0) AS unknown_sales,
       count(DISTINCT f.store_token) FILTER (rnk <= 5) AS top_stores,
       count(DISTINCT f.store_token) FILTER (rnk IS NULL) AS unknown_stores
FROM fact_sales f
LEFT JOIN {{ranked_store_days}} r
    ON r.store_token = f.store_token AND r.t_date IS NOT DISTINCT FROM f.transaction_time::DATE
GROUP BY 1
