WITH inherited AS (
    SELECT s.feed_id, s.stop_id, coalesce(p.stop_name, s.stop_name) AS stop_name,
        coalesce(p.stop_lat, s.stop_lat) AS y, coalesce(p.stop_lon, s.stop_lon) AS x,
        upper(trim(coalesce(p.stop_country, s.stop_country, ''), ' ')) AS code, s.stop_country AS own_country
    FROM kept_stops s
    LEFT JOIN (SELECT * FROM kept_stops WHERE lower(stop_id) NOT IN ('', 'nan')) p
        ON p.feed_id = s.feed_id AND p.stop_id = trim(s.parent_station, ' ')
)
SELECT feed_id, stop_id, stop_name,
    CASE WHEN regexp_full_match(trim(y, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(y, ',', '.')::DOUBLE END AS lat,
    CASE WHEN regexp_full_match(trim(x, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(x, ',', '.')::DOUBLE END AS lon,
    CASE WHEN code IN ('', 'NAN', 'NULL') THEN default_country ELSE code END AS country, own_country
FROM inherited LEFT JOIN feed_countries USING (feed_id)
