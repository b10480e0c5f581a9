-- The rows of the three reports in one table, numbered in the order in which they are written.
SELECT 'output_1_batches' AS report,
       row_number() OVER (ORDER BY batch_date DESC NULLS FIRST) AS row_no,
       * RENAME (batch_date AS report_date)
FROM {{report_batches}}
UNION ALL BY NAME
SELECT 'output_2_daily_sales' AS report,
       row_number() OVER (ORDER BY transaction_date DESC NULLS FIRST) AS row_no,
       * RENAME (transaction_date AS report_date)
FROM {{report_daily_sales}}
UNION ALL BY NAME
SELECT 'output_3_top_stores' AS report,
       row_number() OVER (ORDER BY t_date DESC NULLS FIRST, rnk, store_token) AS row_no,
       * RENAME (t_date AS report_date)
FROM {{report_top_stores}}
