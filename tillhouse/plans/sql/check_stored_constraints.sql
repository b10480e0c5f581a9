WITH faults AS (
    SELECT 'dim_stores' AS table_name, MAP {
        'unique_key': row_number() OVER (PARTITION BY store_token) > 1,
        'store_token': store_token IS DISTINCT FROM coalesce(try(store_token::UUID)::VARCHAR, '?'),
        'store_group': length(store_group) NOT BETWEEN 1 AND 50,
        'store_name': length(store_name) NOT BETWEEN 1 AND 255} AS found
    FROM dim_stores
    UNION ALL
    SELECT 'fact_sales', MAP {
        'unique_key': row_number() OVER (PARTITION BY store_token, transaction_id) > 1,
        'store_token': store_token IS DISTINCT FROM coalesce(try(store_token::UUID)::VARCHAR, '?'),
        'transaction_id':
            transaction_id IS DISTINCT FROM coalesce(try(transaction_id::UUID)::VARCHAR, '?'),
        'receipt_token': length(receipt_token) NOT BETWEEN 1 AND 50,
        'user_role': length(user_role) NOT BETWEEN 1 AND 50,
        'transaction_time': transaction_time IS NULL,
        'amount': amount IS NULL}
    FROM fact_sales
    UNION ALL
    SELECT 'sys_batch_log', MAP {'unique_key': row_number() OVER (PARTITION BY file_name) > 1}
    FROM sys_batch_log
), checks (table_name, checked) AS (
    SELECT 'dim_stores', unnest(['unique_key', 'store_token', 'store_group', 'store_name'])
    UNION ALL
    SELECT 'fact_sales', unnest(['unique_key', 'store_token', 'transaction_id', 'receipt_token',
                                 'user_role', 'transaction_time', 'amount'])
    UNION ALL
    SELECT 'sys_batch_log', 'unique_key'
)
SELECT table_name, checked, count(found) AS total_rows,
       count(*) FILTER (found[checked]) AS violating_rows
FROM checks LEFT JOIN faults USING (table_name)
GROUP BY ALL
