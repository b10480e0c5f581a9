SELECT DATE '2025-11-29' AS snapshot_date, batch_date,
       sum(total_rows)::BIGINT AS total_processed,
       sum(valid_rows)::BIGINT AS valid_rows,
       sum(invalid_rows)::BIGINT AS ignored_rows
FROM sys_batch_log
GROUP BY batch_date
QUALIFY row_number() OVER (ORDER BY batch_date DESC NULLS FIRST) <= 40
