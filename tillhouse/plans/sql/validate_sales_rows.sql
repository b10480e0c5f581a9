WITH judged AS {{judged_sales}}
SELECT j.arrival_no, j.batch_date, j.broken[1] AS reject_reason,
       a.store_token, a.transaction_id, a.receipt_token, a.transaction_time, a.amount, a.user_role
FROM judged j LEFT JOIN judged a ON a.arrival_no = j.arrival_no AND len(a.broken) = 0
