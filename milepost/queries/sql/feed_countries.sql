WITH given AS (
    SELECT feed_id, nullif(trim(country, ' '), '') AS written,
        trim(regexp_replace(lower(country), '[ _.-]+', ' ', 'g'), ' ') AS words
    FROM feeds
)
SELECT feed_id,
    CASE WHEN regexp_full_match(written, '\p{L}{2,3}') THEN upper(written)
        WHEN words = 'french republic' THEN 'FR'
        WHEN words = 'deutschland' THEN 'DE'
        WHEN words = 'czech republic' THEN 'CZ'
        WHEN words IN ('united kingdom', 'britain', 'england', 'scotland', 'wales', 'northern ireland') THEN 'GB'
        ELSE n.code END AS default_country,
    coalesce(s.code, upper(written)) AS rail_country
FROM given
LEFT JOIN english_country_names n ON lower(n.name) = words
LEFT JOIN country_spellings s ON s.spelling = lower(written)
