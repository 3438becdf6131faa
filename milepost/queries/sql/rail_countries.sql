SELECT country_code, country_name_fr AS name_fr, country_name_en AS name_en
FROM rail_dim_country WHERE country_code IN (SELECT country FROM rail_links)
