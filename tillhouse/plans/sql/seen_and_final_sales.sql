-- The sales of the two weeks up to the cut-off: those delivered by then, and all that came.
SELECT transaction_date,
       count(*) FILTER (batch_date <= DATE '2025-08-29') AS seen_sales,
       count(batch_date) AS final_sales
FROM (SELECT DATE '2025-08-16' + unnest(range(14))::INT AS transaction_date)
LEFT JOIN fact_sales ON transaction_time::DATE = transaction_date
GROUP BY transaction_date
