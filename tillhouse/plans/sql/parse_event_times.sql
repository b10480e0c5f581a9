WITH year_first AS (
    SELECT arrival_no,
           trim(transaction_time, ' ')
               .regexp_replace('^(\d\d?)/(\d\d?)/(\d{4})($|[ T])', '\3-\1-\2\4')
               .regexp_replace('^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3')
               .regexp_replace('^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)($|[Z+-])',
                               '\1-\2-\3 \4:\5:\6\7') AS spelling
    FROM raw_sales
), split AS (
    SELECT arrival_no,
           regexp_extract(
               spelling,
               '^(\d{4})-(\d\d?)-(\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]\d)'
                   || '(?::([0-5]\d(?:\.\d{1,6})?))?(?:Z|[+-]\d\d(?::?\d\d)?)?)?$',
               ['y', 'm', 'd', 'hh', 'mm', 'ss']) AS p
    FROM year_first
), parsed AS (
    SELECT arrival_no,
           CASE WHEN p.y > '0000' THEN try_cast(
               format('{}-{}-{} {:0>2}:{:0>2}:{:0>2}', p.y, p.m, p.d, p.hh, p.mm, p.ss)
               AS TIMESTAMP)
           END AS transaction_time
    FROM split
)
SELECT *, transaction_time::DATE AS transaction_date FROM parsed
