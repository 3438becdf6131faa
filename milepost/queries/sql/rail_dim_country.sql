WITH coded AS (
    SELECT *, contains(lower(name_engl), 'united kingdom') AS kingdom,
        CASE WHEN kingdom OR upper(cntr_id) = 'UK' THEN 'GB' ELSE upper(cntr_id) END AS country_code
    FROM country_ref WHERE cntr_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY country_code) AS country_key, country_code,
    min(trim(name_engl, ' ')) AS country_name_en, min(trim(name_fren, ' ')) AS country_name_fr,
    min(CASE WHEN kingdom OR (country_code = 'GB' AND coalesce(trim(iso3_code, ' '), '') = '') THEN 'GBR'
        ELSE iso3_code END) AS iso3_code,
    min(eu_stat) AS eu_member, min(efta_stat) AS efta_member, min(cc_stat) AS candidate_member
FROM coded GROUP BY country_code
