WITH loaded AS {{upsert_sales}},
before AS {{daily_sales_history}},
after AS (WITH fact_sales AS (FROM loaded) FROM {{daily_sales_history}})
SELECT coalesce(n.transaction_date, o.transaction_date) AS transaction_date,
       CASE WHEN o.active_stores IS NULL THEN 'added'
            WHEN n.active_stores IS NULL THEN 'removed' ELSE 'restated' END AS change_kind,
       o.total_sales AS old_total_sales,
       n.* EXCLUDE (transaction_date)
FROM before o FULL JOIN after n ON o.transaction_date IS NOT DISTINCT FROM n.transaction_date
WHERE o IS DISTINCT FROM n
