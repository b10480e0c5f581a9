SELECT arrival_no, keys[1] AS store_token, keys[2] AS transaction_id
FROM (
    SELECT arrival_no,
           [CASE WHEN regexp_full_match(regexp_replace(spelling, '^\{(.*)\}$', '\1'),
                                        '[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}')
                 THEN translate(spelling, '{}-', '')::UUID::VARCHAR END
            FOR spelling IN [store_token, transaction_id]] AS keys
    FROM raw_sales
)
