SELECT t.*, first_seen
FROM transport_trips t JOIN flight_trips f ON t.source = 'flights' AND t.trip_id = f.flight_id::VARCHAR
