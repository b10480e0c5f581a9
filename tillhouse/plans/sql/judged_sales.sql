-- Every delivered sales row with its cleaned values and the columns whose rules it breaks.
SELECT arrival_no, file_name, delivered_at,
       coalesce(named_date, DATE '2025-11-29') AS batch_date,
       k.store_token, k.transaction_id,
       nullif(r.receipt_token[1:50], '') AS receipt_token,
       t.transaction_time, a.amount,
       nullif(r.user_role[1:50], '') AS user_role,
       [name FOR name IN [
           CASE WHEN a.amount IS NULL THEN 'amount' END,
           CASE WHEN k.store_token IS NULL THEN 'store_token' END,
           CASE WHEN k.transaction_id IS NULL THEN 'transaction_id' END,
           CASE WHEN length(rtrim(r.receipt_token, ' ')) > 50 THEN 'receipt_token' END,
           CASE WHEN t.transaction_time IS NULL THEN 'transaction_time' END,
           CASE WHEN length(rtrim(r.user_role, ' ')) > 50 THEN 'user_role' END
       ] IF name IS NOT NULL] AS broken
FROM raw_sales r
JOIN {{clean_amounts}} a USING (arrival_no)
JOIN {{normalize_uuid_keys}} k USING (arrival_no)
JOIN {{parse_event_times}} t USING (arrival_no)
JOIN {{named_dates}} USING (file_name)
