WITH sales AS (
    SELECT * FROM {{priced_sales}} WHERE batch_date IS NOT NULL
), totals AS (
    SELECT snapshot_date, t_date AS transaction_date,
           count(DISTINCT store_token) AS active_stores,
           count(*) AS priced_count,
           sum(amount) AS total_sales
    FROM (SELECT DISTINCT batch_date AS snapshot_date FROM sales)
    JOIN sales ON batch_date <= snapshot_date
    GROUP BY ALL
)
SELECT * EXCLUDE (priced_count),
       sum(total_sales) OVER (PARTITION BY snapshot_date, last_day(transaction_date)
                              ORDER BY transaction_date) AS mtd_sales_accumulated
FROM {{exact_means}}
QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY transaction_date DESC) <= 40
