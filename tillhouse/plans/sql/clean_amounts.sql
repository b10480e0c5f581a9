SELECT arrival_no,
       CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(number AS DECIMAL(12, 2)) END AS amount
FROM (
    SELECT arrival_no, trim(replace(amount, '$', ''), E' \t\r\n') AS number FROM raw_sales
)
