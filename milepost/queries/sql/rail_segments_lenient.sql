SELECT * REPLACE (coalesce(departure_time, arrival_time) AS departure_time),
    regexp_full_match(coalesce(departure_time, arrival_time, ''), '(2[0-3]|0[0-5]):[0-5][0-9]:[0-5][0-9]') AS is_night
FROM rail_segments
WHERE departure_lat IS NOT NULL AND arrival_lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, departure_stop_id, arrival_stop_id, service_date ORDER BY feed_id) = 1
