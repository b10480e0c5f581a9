WITH entries AS (
    SELECT * FROM fact_sales UNION ALL BY NAME SELECT * FROM {{accepted_sales}}
), steps AS (
    SELECT *, row_number() OVER sale AS entry_no,
           lag(amount) OVER sale AS old_amount, lag(transaction_time) OVER sale AS old_time
    FROM entries
    WINDOW sale AS (PARTITION BY store_token, transaction_id ORDER BY arrival_no NULLS FIRST)
)
SELECT arrival_no, file_name, store_token, transaction_id,
       row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY arrival_no)
           AS correction_no,
       old_amount, amount AS new_amount, old_time, transaction_time AS new_time
FROM steps
WHERE entry_no > 1
  AND (amount IS DISTINCT FROM old_amount OR transaction_time IS DISTINCT FROM old_time)
