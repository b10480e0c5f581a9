-- The date in each sales file name; null if it holds none.
SELECT file_name,
       CASE WHEN regexp_full_match(piece, '\d{8}') AND piece >= '0001'
            THEN try_cast(piece[1:4] || '-' || piece[5:6] || '-' || piece[7:8] AS DATE)
       END AS named_date
FROM (
    SELECT DISTINCT file_name, replace(split_part(file_name, '_', 2), '.csv', '') AS piece
    FROM raw_sales
)
