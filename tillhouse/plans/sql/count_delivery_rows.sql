SELECT file_name, delivered_at,
       count(*) AS total_rows,
       count(*) FILTER (len(broken) = 0) AS valid_rows,
       count(*) FILTER (len(broken) > 0) AS invalid_rows,
       count(DISTINCT (store_token, transaction_id)) FILTER (len(broken) = 0) AS distinct_sales,
       file_name IN (SELECT file_name FROM sys_batch_log)
           OR row_number() OVER (PARTITION BY file_name ORDER BY delivered_at) > 1 AS redelivered
FROM {{judged_sales}}
GROUP BY file_name, delivered_at
