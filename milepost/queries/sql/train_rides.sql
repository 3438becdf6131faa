SELECT feed_id, trip_id, a.is_night, a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
    a.departure, b.arrival
FROM station_calls a JOIN station_calls b USING (feed_id, trip_id)
WHERE a.stop_sequence < b.stop_sequence
