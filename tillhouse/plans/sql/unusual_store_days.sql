WITH days AS (
    SELECT store_token, t_date, sum(amount) AS total FROM {{priced_sales}} GROUP BY ALL
), levels AS (
    SELECT store_token, count(*) AS selling_days,
           list_sort(list(total))[(count(*) + 1) // 2] AS median_total
    FROM days
    GROUP BY store_token
), spreads AS (
    SELECT store_token,
           list_sort(list(abs(total - median_total)))[(count(*) + 1) // 2] AS median_deviation
    FROM days JOIN levels USING (store_token)
    GROUP BY store_token
)
SELECT store_token, t_date, total, median_total, median_deviation, selling_days
FROM days JOIN levels USING (store_token) JOIN spreads USING (store_token)
WHERE selling_days >= 10 AND median_deviation > 0
  AND abs(total - median_total) > 10 * median_deviation
