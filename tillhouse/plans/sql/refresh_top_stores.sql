SELECT coalesce(n.t_date, o.t_date) AS t_date,
       coalesce(n.store_token, o.store_token) AS store_token,
       CASE WHEN o.rnk IS NULL THEN 'entered'
            WHEN n.rnk IS NULL THEN 'left' ELSE 'changed' END AS change_kind,
       o.rnk AS old_rnk, n.rnk AS new_rnk,
       o.total AS old_total, n.total AS new_total,
       o.store_name AS old_name, n.store_name AS new_name
FROM {{report_top_stores}} o
FULL JOIN {{top_stores_after_load}} n
    ON o.t_date IS NOT DISTINCT FROM n.t_date AND o.store_token = n.store_token
WHERE o IS DISTINCT FROM n
