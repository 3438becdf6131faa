SELECT row_number() OVER (ORDER BY operator_id) AS operator_key, operator_id,
    CASE WHEN linked THEN operator_id ELSE listed_name END AS operator_name,
    coalesce(link_country, listed_country) AS operator_country, coalesce(listed, false) AS is_night_operator
FROM (SELECT operator AS operator_id, min(country) AS link_country, true AS linked FROM rail_links GROUP BY 1)
FULL JOIN (
    SELECT operator_id, min(operator_name) AS listed_name,
        min(coalesce(code, nullif(operator_country, ''))) AS listed_country, true AS listed
    FROM night_operators LEFT JOIN country_spellings ON spelling = lower(nullif(operator_country, ''))
    WHERE operator_id IS NOT NULL GROUP BY 1
) USING (operator_id)
