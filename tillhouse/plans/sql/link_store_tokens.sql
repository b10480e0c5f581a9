WITH RECURSIVE links AS (
    SELECT DISTINCT a.store_token AS one, b.store_token AS other
    FROM fact_sales a JOIN fact_sales b USING (transaction_id)
    WHERE transaction_id <> '00000000-0000-0000-0000-000000000000'
), reach (store_token, member) AS (
    SELECT store_token, store_token FROM fact_sales
    UNION
    SELECT store_token, other FROM reach JOIN links ON one = member
)
SELECT store_token, min(member) AS family_token, count(DISTINCT member) AS family_size
FROM reach
GROUP BY store_token
