WITH charges AS (
    SELECT *, lag(transaction_time) OVER (PARTITION BY store_token, receipt_token, amount
                                          ORDER BY transaction_time) AS previous_time
    FROM fact_sales
    WHERE receipt_token IS NOT NULL AND transaction_time IS NOT NULL AND amount > 0
), bursts AS (
    SELECT *, max(transaction_time)
                  FILTER ((transaction_time <= previous_time + INTERVAL 120 SECOND) IS NOT TRUE)
                  OVER (PARTITION BY store_token, receipt_token, amount ORDER BY transaction_time)
                  AS first_time
    FROM charges
)
SELECT store_token, receipt_token, amount, first_time, max(transaction_time) AS last_time,
       count(*) AS charge_count, sum(amount) - amount AS excess_amount
FROM bursts
GROUP BY store_token, receipt_token, amount, first_time
HAVING count(*) > 1
