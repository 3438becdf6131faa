SELECT country_code, iso3_code, country_name_fr AS name_fr, country_name_en AS name_en,
    (SELECT count(*) FROM rail_links WHERE country = country_code) AS trips
FROM rail_dim_country WHERE eu_member = 'T' OR efta_member = 'T' OR candidate_member = 'T'
