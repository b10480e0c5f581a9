WITH remaining AS (
    SELECT * FROM raw_sales
    WHERE delivered_at::DATE NOT BETWEEN DATE '2025-10-20' AND DATE '2025-10-26'
), repaired AS (
    WITH raw_sales AS (FROM remaining) FROM {{upsert_sales}}
)
SELECT store_token, transaction_id,
       if(r.store_token IS NULL, 'delete', 'restore') AS repair_kind,
       r.receipt_token, r.transaction_time, r.amount, r.user_role, r.batch_date
FROM (FROM {{upsert_sales}} EXCEPT FROM repaired)
LEFT JOIN repaired r USING (store_token, transaction_id)
