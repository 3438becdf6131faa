SELECT feed_id, trip_id, true AS departs, departure_station AS station,
    (round(departure_lat::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lat_e4,
    (round(departure_lon::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lon_e4
FROM rail_segments_valid
UNION ALL
SELECT feed_id, trip_id, false AS departs, arrival_station AS station,
    (round(arrival_lat::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lat_e4,
    (round(arrival_lon::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lon_e4
FROM rail_segments_valid
