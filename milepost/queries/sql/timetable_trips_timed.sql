SELECT t.*, departure_time, arrival_time FROM timetable_trips t JOIN trip_endpoints USING (feed_id, trip_id)
