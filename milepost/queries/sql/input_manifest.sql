WITH split AS (
    SELECT file_id, line_no, nullif(upper(regexp_extract(line, '\| *(\p{L}{2,3})$', 1)), '') AS stated,
        trim(regexp_replace(line, '\| *\p{L}{2,3}$', ''), ' ') AS entry
    FROM list_lines WHERE kind = 'input_list'
), answered AS (
    SELECT entry, row_number() OVER (ORDER BY file_id, line_no) AS turn,
        coalesce(stated, u.country, f.country) AS country,
        CASE WHEN stated IS NOT NULL THEN 'stated' ELSE coalesce(u.kind, f.kind) END AS origin
    FROM split
    LEFT JOIN catalog_url_countries u ON u.kind = 'url' AND u.lookup = entry
    LEFT JOIN catalog_url_countries f ON f.kind = 'file_name' AND f.lookup = string_split(entry, '/')[-1]
    WHERE entry <> '' AND entry NOT IN (SELECT url FROM ignored_urls)
)
SELECT entry, row_number() OVER (ORDER BY min(turn)) AS position,
    arg_min(country, turn) FILTER (WHERE country IS NOT NULL) AS country,
    arg_min(origin, turn) FILTER (WHERE origin IS NOT NULL) AS origin
FROM answered GROUP BY entry
