SELECT row_number() OVER (ORDER BY route_id, operator, country NULLS FIRST) AS route_key,
    route_id, operator AS operator_id, country AS country_code, min(route_type) AS route_type
FROM rail_links WHERE route_id IS NOT NULL GROUP BY route_id, operator, country
