SELECT * REPLACE (coalesce(departure_time, arrival_time) AS departure_time)
FROM rail_segments
QUALIFY row_number() OVER (PARTITION BY trip_id, departure_stop_id, arrival_stop_id, service_date ORDER BY feed_id) = 1
