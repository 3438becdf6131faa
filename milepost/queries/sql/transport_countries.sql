SELECT DISTINCT pays AS country_code, coalesce(name, pays) AS country_name
FROM transport_stations
LEFT JOIN english_country_names ON code = CASE pays WHEN 'UK' THEN 'GB' ELSE pays END
WHERE pays IS NOT NULL
