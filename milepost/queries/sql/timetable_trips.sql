WITH declared AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(distance, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(distance, ',', '.')::DOUBLE END
            AS km,
        CASE WHEN regexp_full_match(trim(emissions, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(emissions, ',', '.')::DOUBLE END
            AS kg
    FROM kept_trips
)
SELECT t.feed_id, t.trip_id, transport_type, specificite, train_type,
    transport_type = 'train' AND (r.is_night OR file_type = 'xlsx'
        OR regexp_matches(lower(coalesce(trip_short_name, '')), 'night|nuit|noct|sleeper|sleeping|couchette'))
        AS is_night,
    coalesce(km, r.distance_km) AS distance_km, coalesce(kg, r.co2_kg) AS co2_kg,
    departure_stop_id, d.stop_name AS departure_station, d.lat AS departure_lat, d.lon AS departure_lon,
    d.country AS departure_country,
    arrival_stop_id, a.stop_name AS arrival_station, a.lat AS arrival_lat, a.lon AS arrival_lon,
    a.country AS arrival_country
FROM declared t
JOIN feeds f ON f.feed_id = t.feed_id
JOIN routes_classified r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
JOIN trip_endpoints e ON e.feed_id = t.feed_id AND e.trip_id = t.trip_id
LEFT JOIN stops_resolved d ON d.feed_id = t.feed_id AND d.stop_id = departure_stop_id
LEFT JOIN stops_resolved a ON a.feed_id = t.feed_id AND a.stop_id = arrival_stop_id
WHERE t.feed_id IN (SELECT feed_id FROM gtfs_stops)
