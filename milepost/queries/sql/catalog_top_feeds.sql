WITH scored AS (
    SELECT *, coalesce(lower(is_official) IN ('true', 't', '1'), false) AS official,
        len([
            word FOR word IN ['rail', 'railway', 'train', 'railways', 'national', 'sncf', 'db', 'tgv', 'ic', 'intercity']
            IF contains(lower(concat_ws(' ', name, provider, note)), word)
        ])::INTEGER + (coalesce(trim(municipality, ' '), '') IN ('', 'nan'))::INTEGER + 2 * official::INTEGER AS score
    FROM catalog_entries
    WHERE lower(data_type) = 'gtfs' AND lower(status) = 'active' AND url IS NOT NULL
        AND country IN ('AT', 'BE', 'DE', 'DK', 'ES', 'FR', 'GB', 'IT', 'NL', 'NO', 'PL', 'SE')
)
SELECT country, row_no,
    coalesce(nullif(nullif(trim(id, ' '), ''), 'nan'), nullif(nullif(trim(provider, ' '), ''), 'nan'),
        nullif(nullif(trim(name, ' '), ''), 'nan'), 'unknown_operator') AS operator,
    url, nullif(direct, url) AS fallback_url, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY country ORDER BY official DESC, score DESC, row_no) = 1
