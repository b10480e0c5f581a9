WITH entries AS (
    SELECT store_token, store_name, updated_at AS since, NULL AS arrival_no FROM dim_stores
    UNION ALL
    SELECT store_token, store_name, delivered_at, arrival_no FROM {{accepted_stores}}
), starts AS (
    SELECT * FROM entries
    WINDOW store AS (PARTITION BY store_token ORDER BY arrival_no NULLS FIRST)
    QUALIFY row_number() OVER store = 1 OR store_name IS DISTINCT FROM lag(store_name) OVER store
)
SELECT store_token, row_number() OVER history AS version_no, store_name,
       since AS valid_from, lead(since) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY store_token ORDER BY arrival_no NULLS FIRST)
