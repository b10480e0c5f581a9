SELECT store_token, transaction_id,
       CASE WHEN f.store_token IS NULL THEN 'insert'
            WHEN f.amount = n.amount AND f.transaction_time = n.transaction_time THEN 'unchanged'
            ELSE 'update' END AS change_kind,
       f.amount AS old_amount, n.amount AS new_amount,
       f.transaction_time AS old_time, n.transaction_time AS new_time
FROM {{collapse_repeated_sales}} n LEFT JOIN fact_sales f USING (store_token, transaction_id)
