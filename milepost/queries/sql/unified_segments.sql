WITH elected AS (
    SELECT feed_id, trip_id, departs, station_name, lat, lon
    FROM segment_ends
    JOIN canonical_station_names USING (lat_e4, lon_e4)
    JOIN canonical_station_points USING (station_name)
), unified AS (
    SELECT s.* REPLACE (
        coalesce(d.station_name, departure_station) AS departure_station,
        coalesce(d.lat, departure_lat) AS departure_lat, coalesce(d.lon, departure_lon) AS departure_lon,
        coalesce(a.station_name, arrival_station) AS arrival_station,
        coalesce(a.lat, arrival_lat) AS arrival_lat, coalesce(a.lon, arrival_lon) AS arrival_lon
    )
    FROM rail_segments_valid s
    LEFT JOIN elected d ON d.feed_id = s.feed_id AND d.trip_id = s.trip_id AND d.departs
    LEFT JOIN elected a ON a.feed_id = s.feed_id AND a.trip_id = s.trip_id AND NOT a.departs
)
SELECT *,
    round(1.3 * (2 * 6371.0 * asin(sqrt(pow(sin(radians(arrival_lat - departure_lat) / 2), 2)
        + cos(radians(departure_lat)) * cos(radians(arrival_lat)) * pow(sin(radians(arrival_lon - departure_lon) / 2), 2)))
    ))::INTEGER AS distance_km
FROM unified
