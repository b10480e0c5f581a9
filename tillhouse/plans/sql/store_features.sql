SELECT store_token,
       avg((transaction_time::TIME < TIME '12:00')::INT) AS morning_share,
       avg((transaction_time::TIME >= TIME '18:00')::INT) AS evening_share,
       avg((isodow(transaction_time) >= 6)::INT) AS weekend_share,
       log10(avg(amount)) AS log_amount
FROM {{priced_sales}}
WHERE amount > 0
GROUP BY store_token
HAVING count(*) >= 20
