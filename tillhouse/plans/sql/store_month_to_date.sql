WITH days AS (
    SELECT store_token, t_date, sales_month, sum(amount) AS total FROM {{priced_sales}} GROUP BY ALL
)
SELECT d.store_token, d.t_date AS transaction_date, d.total AS total_sales,
       sum(o.total) FILTER (o.sales_month = d.sales_month) AS mtd_sales,
       coalesce(sum(o.total) FILTER (o.sales_month = d.sales_month - INTERVAL 1 MONTH), 0)
           AS previous_mtd_sales
FROM days d JOIN days o ON o.store_token = d.store_token AND day(o.t_date) <= day(d.t_date)
GROUP BY d.store_token, d.t_date, d.total
