SELECT * FROM sys_batch_log
UNION ALL
SELECT file_name, coalesce(named_date, DATE '2025-11-29'), 'sales', TIMESTAMP '2025-11-29',
       total_rows, valid_rows, invalid_rows
FROM {{count_delivery_rows}} JOIN {{named_dates}} USING (file_name)
WHERE NOT redelivered
