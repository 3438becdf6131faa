SELECT from_lat, from_lon, to_lat, to_lon,
    1.3 * 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(to_lat - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lon - from_lon) / 2), 2)))) AS distance_km,
    count(DISTINCT (feed_id, trip_id)) AS trains,
    count(DISTINCT (feed_id, trip_id)) FILTER (WHERE is_night) AS night_trains,
    min(arrival - departure) FILTER (WHERE arrival > departure) AS fastest_seconds
FROM train_rides
GROUP BY from_lat, from_lon, to_lat, to_lon
HAVING distance_km >= 100
