WITH counts AS (
    SELECT batch_date,
           count(file_name) AS logged_files,
           coalesce(sum(valid_rows), 0)::BIGINT AS logged_valid_rows,
           count(transaction_id) AS fact_rows,
           logged_valid_rows - fact_rows AS absorbed_rows,
           count(file_name) FILTER ((total_rows = valid_rows + invalid_rows) IS NOT TRUE)
               AS inconsistent_files
    FROM (FROM sys_batch_log UNION ALL BY NAME FROM fact_sales)
    GROUP BY batch_date
)
SELECT *, CASE WHEN logged_files = 0 THEN 'unlogged'
               WHEN absorbed_rows < 0 THEN 'excess_facts' ELSE 'ok' END AS status
FROM counts
