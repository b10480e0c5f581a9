WITH days AS (
    SELECT *, lag(t_date) OVER (PARTITION BY store_token ORDER BY t_date)
                  IS DISTINCT FROM t_date - 1 AS starts
    FROM {{report_top_stores}}
    WHERE t_date IS NOT NULL
), runs AS (
    SELECT *, max(t_date) FILTER (starts) OVER (PARTITION BY store_token ORDER BY t_date)
                  AS start_date
    FROM days
)
SELECT store_token, start_date, max(t_date) AS end_date, count(*) AS streak_days,
       min(rnk) AS best_rnk, count(*) FILTER (rnk = 1) AS days_first
FROM runs
GROUP BY ALL
