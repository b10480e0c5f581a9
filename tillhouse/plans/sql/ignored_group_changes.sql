WITH offers AS (
    SELECT *, arrival_no = max(arrival_no) OVER (PARTITION BY store_token) AS is_last
    FROM {{accepted_stores}}
)
SELECT store_token, o.store_group AS offered_group, d.store_group AS kept_group,
       count(*) AS offer_count, min(arrival_no) AS first_arrival_no, bool_or(is_last) AS is_latest
FROM offers o JOIN {{upsert_stores}} d USING (store_token)
WHERE o.store_group IS DISTINCT FROM d.store_group
GROUP BY ALL
