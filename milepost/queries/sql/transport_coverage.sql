SELECT scope, country_code, count(DISTINCT trajet_id) AS trips
FROM (SELECT scope, trajet_id, unnest([departure_pays, arrival_pays]) AS country_code FROM scoped_trajets)
WHERE country_code IS NOT NULL GROUP BY ALL
