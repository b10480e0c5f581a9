WITH tokens AS (
    WITH raw_sales AS (SELECT arrival_no, store_token, NULL AS transaction_id FROM raw_stores)
    SELECT arrival_no, store_token AS token FROM {{normalize_uuid_keys}}
), judged AS (
    SELECT *, CASE WHEN length(rtrim(store_group, ' ')) > 50 THEN 'store_group'
                   WHEN token IS NULL THEN 'store_token'
                   WHEN length(rtrim(store_name, ' ')) > 255 THEN 'store_name' END AS reject_reason
    FROM raw_stores JOIN tokens USING (arrival_no)
)
SELECT arrival_no, reject_reason,
       CASE WHEN reject_reason IS NULL THEN nullif(store_group[1:50], '') END AS store_group,
       CASE WHEN reject_reason IS NULL THEN token END AS store_token,
       CASE WHEN reject_reason IS NULL THEN nullif(store_name[1:255], '') END AS store_name
FROM judged
