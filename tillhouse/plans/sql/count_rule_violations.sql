WITH fields AS (
    FROM raw_sales UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (
        store_token, transaction_id, receipt_token, transaction_time, amount, user_role))
)
SELECT batch_date, column_name,
       count(*) AS total_rows,
       count(*) FILTER (coalesce(delivered, '') = '') AS missing_rows,
       count(*) FILTER (list_contains(broken, column_name)) AS failing_rows,
       count(*) FILTER (broken = [column_name]) AS sole_failures
FROM fields JOIN {{judged_sales}} USING (arrival_no)
GROUP BY ALL
