WITH net AS (
    SELECT store_token,
           first(store_group ORDER BY arrival_no) AS store_group,
           last(store_name ORDER BY arrival_no) AS store_name
    FROM {{accepted_stores}}
    GROUP BY store_token
)
SELECT store_token,
       if(d.store_token IS NULL, n.store_group, d.store_group) AS store_group,
       if(n.store_token IS NULL, d.store_name, n.store_name) AS store_name,
       if(n.store_token IS NULL, d.updated_at, TIMESTAMP '2025-11-29') AS updated_at
FROM dim_stores d FULL JOIN net n USING (store_token)
