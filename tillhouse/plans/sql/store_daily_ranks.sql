WITH ranked AS {{ranked_store_days}}
SELECT today.*, yesterday.rnk AS previous_rnk
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.store_token = today.store_token AND yesterday.t_date = today.t_date - 1
