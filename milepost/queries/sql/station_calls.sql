SELECT feed_id, trip_id, is_night, stop_sequence, cluster_lat AS lat, cluster_lon AS lon,
    coalesce(arrival_seconds, departure_seconds) AS arrival, coalesce(departure_seconds, arrival_seconds) AS departure
FROM stop_times_clean
JOIN timetable_trips USING (feed_id, trip_id)
JOIN station_point_clusters USING (feed_id, stop_id)
SEMI JOIN strict_stops USING (feed_id, stop_id)
WHERE transport_type = 'train' AND feed_id IN (SELECT feed_id FROM newest_downloads)
QUALIFY row_number() OVER (
    PARTITION BY feed_id, trip_id, stop_sequence ORDER BY stop_id, arrival_seconds, departure_seconds
) = 1
