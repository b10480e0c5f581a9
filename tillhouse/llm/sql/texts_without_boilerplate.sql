WITH lines AS (
    SELECT doc_id, source, place, line,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT lines.source, bare
    FROM lines
    JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) sites
        ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE bare <> ''
    GROUP BY lines.source, bare, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.01
), cleaned AS (
    SELECT doc_id, count(boilerplate.bare) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate.bare IS NULL), '') AS text
    FROM lines
    LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.bare = boilerplate.bare
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_dropped_lines, 0)::INTEGER AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
