SELECT lower(trim(spelling, ' ')) AS spelling, min(country_code) AS code
FROM (
    SELECT country_code, unnest([country_code, country_name_en, country_name_fr, iso3_code]) AS spelling
    FROM rail_dim_country
)
GROUP BY 1
