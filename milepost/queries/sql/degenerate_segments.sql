SELECT feed_id, trip_id,
    CASE WHEN trim(departure_stop_id, ' ') = trim(arrival_stop_id, ' ') THEN 'same_stop'
        WHEN departure_station <> '' AND lower(departure_station) = lower(arrival_station) THEN 'same_name'
        WHEN departure_lat = arrival_lat AND departure_lon = arrival_lon THEN 'same_point' END AS reason,
    departure_stop_id, arrival_stop_id
FROM rail_segments_valid WHERE reason IS NOT NULL
