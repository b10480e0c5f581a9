SELECT transaction_id, store_token,
       if(f.store_token IS NULL, n.receipt_token, f.receipt_token) AS receipt_token,
       if(n.store_token IS NULL, f.transaction_time, n.transaction_time) AS transaction_time,
       if(n.store_token IS NULL, f.amount, n.amount) AS amount,
       if(f.store_token IS NULL, n.user_role, f.user_role) AS user_role,
       if(f.store_token IS NULL, n.batch_date, f.batch_date) AS batch_date,
       if(f.store_token IS NULL, TIMESTAMP '2025-11-29', f.loaded_at) AS loaded_at
FROM fact_sales f FULL JOIN {{collapse_repeated_sales}} n USING (store_token, transaction_id)
