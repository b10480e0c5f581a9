-- The facts that have a time and an amount, with their day and month.
SELECT *, transaction_time::DATE AS t_date,
       date_trunc('month', transaction_time)::DATE AS sales_month
FROM fact_sales
WHERE transaction_time IS NOT NULL AND amount IS NOT NULL
