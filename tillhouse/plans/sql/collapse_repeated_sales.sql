SELECT store_token, transaction_id, receipt_token,
       last_value(transaction_time) OVER sale AS transaction_time,
       last_value(amount) OVER sale AS amount,
       user_role, batch_date,
       count(*) OVER sale AS row_count
FROM {{accepted_sales}}
WINDOW sale AS (PARTITION BY store_token, transaction_id ORDER BY arrival_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER sale = 1
