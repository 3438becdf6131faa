SELECT feed_id::VARCHAR AS source, * EXCLUDE (feed_id) FROM timetable_trips
UNION ALL BY NAME
SELECT 'flights' AS source, flight_id::VARCHAR AS trip_id, 'avion' AS transport_type, false AS is_night,
    * EXCLUDE (flight_id, first_seen)
FROM flight_trips
