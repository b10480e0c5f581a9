WITH totals AS (
    SELECT ['group_month', 'group', 'month', 'all'][grouping(store_group, sales_month) + 1]
               AS grain,
           store_group, sales_month,
           count(DISTINCT store_token) AS active_stores,
           count(*) AS priced_count,
           sum(amount) AS total_sales
    FROM {{priced_sales}} JOIN dim_stores USING (store_token)
    GROUP BY CUBE (store_group, sales_month)
    HAVING count(*) > 0
)
SELECT * RENAME (priced_count AS sale_count) FROM {{exact_means}}
