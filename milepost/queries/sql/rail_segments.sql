WITH titled AS (
    SELECT *, array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(stop_name, ' ')), ' ')], ' ') AS station
    FROM strict_stops
)
SELECT t.feed_id, t.trip_id, rail_country AS country, f.operator, t.route_id,
    TRY_CAST(regexp_extract(trim(route_type, ' '), '^(-?[0-9]+)([.,][0-9]+)?$', 1) AS INTEGER) AS route_type,
    departure_stop_id, departure_time, d.station AS departure_station, d.lat AS departure_lat, d.lon AS departure_lon,
    arrival_stop_id, arrival_time, a.station AS arrival_station, a.lat AS arrival_lat, a.lon AS arrival_lon,
    coalesce(upper(d.own_country) <> upper(a.own_country), false) AS is_cross_border, service_date
FROM kept_trips t
JOIN feeds f ON f.feed_id = t.feed_id
JOIN feed_countries c ON c.feed_id = t.feed_id
JOIN trip_endpoints e ON e.feed_id = t.feed_id AND e.trip_id = t.trip_id
LEFT JOIN kept_routes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
LEFT JOIN service_dates s ON s.feed_id = t.feed_id AND s.service_id = t.service_id
LEFT JOIN titled d ON d.feed_id = t.feed_id AND d.stop_id = departure_stop_id
LEFT JOIN titled a ON a.feed_id = t.feed_id AND a.stop_id = arrival_stop_id
WHERE t.feed_id IN (SELECT feed_id FROM strict_stops)
