-- What each forecast is compared with: the day's sales, and those of that weekday before the start.
WITH days AS (
    SELECT store_token, t_date, sum(amount) AS total FROM {{priced_sales}} GROUP BY ALL
), wanted AS (
    SELECT store_token, DATE '2025-09-14' + unnest(range(14))::INT AS forecast_date
    FROM (SELECT DISTINCT store_token FROM days WHERE t_date < DATE '2025-09-14')
)
SELECT store_token, forecast_date,
       coalesce(sum(total) FILTER (t_date = forecast_date), 0) AS actual_sales,
       coalesce(sum(total) FILTER (isodow(t_date) = isodow(forecast_date)
                                   AND t_date BETWEEN DATE '2025-09-07' AND DATE '2025-09-13'), 0)
           AS baseline_sales
FROM wanted JOIN days USING (store_token)
GROUP BY ALL
