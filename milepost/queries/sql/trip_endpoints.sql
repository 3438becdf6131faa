SELECT * EXCLUDE (first_sequence, last_sequence)
FROM stream_trip_endpoints
JOIN (SELECT feed_id, trip_id, count(DISTINCT stop_sequence) AS calls FROM stop_times_clean GROUP BY ALL)
    USING (feed_id, trip_id)
