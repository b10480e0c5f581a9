SELECT file_name, delivered_at,
       coalesce(named_date, DATE '2025-11-29') AS batch_date,
       named_date IS NOT NULL AS from_name,
       delivered_at::DATE - coalesce(named_date, DATE '2025-11-29') AS days_after_batch,
       count(*) AS total_rows
FROM raw_sales JOIN {{named_dates}} USING (file_name)
GROUP BY ALL
