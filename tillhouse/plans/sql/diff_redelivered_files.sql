WITH pairs AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY file_name ORDER BY delivered_at)
                  AS previous_delivered_at
    FROM (SELECT DISTINCT file_name, delivered_at FROM raw_sales)
    QUALIFY previous_delivered_at IS NOT NULL
), sales AS (
    SELECT file_name, delivered_at, store_token, transaction_id,
           {'amount': amount, 'time': transaction_time} AS content
    FROM {{accepted_sales}}
    QUALIFY arrival_no = max(arrival_no)
        OVER (PARTITION BY file_name, delivered_at, store_token, transaction_id)
), earlier AS (
    SELECT s.* REPLACE (p.delivered_at AS delivered_at)
    FROM sales s
    JOIN pairs p ON p.file_name = s.file_name AND p.previous_delivered_at = s.delivered_at
), compared AS (
    SELECT file_name, delivered_at,
           CASE WHEN e.content IS NULL THEN 'added' WHEN s.content IS NULL THEN 'dropped'
                WHEN s.content = e.content THEN 'same' ELSE 'changed' END AS fate
    FROM sales s FULL JOIN earlier e USING (file_name, delivered_at, store_token, transaction_id)
)
SELECT file_name, delivered_at, previous_delivered_at,
       count(*) FILTER (fate = 'added') AS added_sales,
       count(*) FILTER (fate = 'dropped') AS dropped_sales,
       count(*) FILTER (fate = 'changed') AS changed_sales,
       count(*) FILTER (fate = 'same') AS same_sales
FROM pairs LEFT JOIN compared USING (file_name, delivered_at)
GROUP BY ALL
