WITH headers AS (
    SELECT file_name,
           if(contains(file_name, 'stores'), 'stores', 'sales') AS kind,
           rtrim(regexp_replace(header_line, '^\x{FEFF}', ''), chr(13)) AS header
    FROM inbox_files
    WHERE regexp_full_match(file_name, '[^/]*(stores|sales)[^/]*\.csv')
), named AS (
    SELECT file_name, kind,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS names,
           if(kind = 'stores', ['store_group', 'store_token', 'store_name'],
              ['store_token', 'transaction_id', 'receipt_token', 'transaction_time', 'amount',
               'user_role']) AS required
    FROM headers
    WHERE trim(header, E' \t') <> ''
)
SELECT kind, array_to_string(names, ',') AS layout,
       coalesce(array_to_string([name FOR name IN required IF name NOT IN names], ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           [name FOR name, place IN names
            IF name NOT IN required OR list_position(names, name) < place], ','), '')
           AS extra_columns,
       count(*) AS file_count, min(file_name) AS first_file
FROM named
GROUP BY ALL
