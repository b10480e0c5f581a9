WITH judged AS (
    SELECT *, min(arrival_no) FILTER (broken[1] <> 'amount')
                  OVER (PARTITION BY file_name, delivered_at) AS first_bad_row
    FROM {{judged_sales}}
), applied AS (
    SELECT * FROM judged WHERE first_bad_row IS NULL AND len(broken) = 0
), inserts AS (
    SELECT min(arrival_no) AS arrival_no
    FROM applied ANTI JOIN fact_sales USING (store_token, transaction_id)
    GROUP BY store_token, transaction_id
)
SELECT file_name, delivered_at,
       if(first_bad_row IS NULL, 'loaded', 'failed') AS outcome,
       first_bad_row,
       count(*) FILTER (arrival_no IN (SELECT arrival_no FROM applied)) AS loaded_rows,
       count(*) FILTER (arrival_no IN (SELECT arrival_no FROM inserts)) AS new_facts
FROM judged
GROUP BY file_name, delivered_at, first_bad_row
