SELECT DATE '2025-11-29' AS snapshot_date, *
FROM {{daily_sales_history}}
QUALIFY row_number() OVER (ORDER BY transaction_date DESC NULLS FIRST) <= 40
