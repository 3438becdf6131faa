SELECT row_number() OVER (ORDER BY country_code) AS country_key, country_code,
    '' AS country_name_en, '' AS country_name_fr, '' AS iso3_code,
    NULL::VARCHAR AS eu_member, NULL::VARCHAR AS efta_member, NULL::VARCHAR AS candidate_member
FROM (
    SELECT DISTINCT upper(trim(country, ' ')) AS country_code FROM feeds
    WHERE feed_id IN (SELECT feed_id FROM unified_segments WHERE distance_km >= 100)
)
WHERE country_code <> ''
