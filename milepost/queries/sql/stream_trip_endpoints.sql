WITH ranked AS (
    SELECT *, coalesce(arrival_time, departure_time) AS clock,
        CASE WHEN arrival_time IS NULL THEN departure_seconds ELSE arrival_seconds END AS elapsed,
        row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY
            stop_sequence, stop_id, arrival_time, departure_time, arrival_seconds, departure_seconds) AS from_start,
        row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY
            stop_sequence DESC, stop_id, arrival_time, departure_time, arrival_seconds, departure_seconds) AS from_end
    FROM stop_times_clean
)
SELECT feed_id, trip_id,
    d.stop_id AS departure_stop_id, d.clock AS departure_time, d.elapsed AS departure_seconds,
    a.stop_id AS arrival_stop_id, a.clock AS arrival_time, a.elapsed AS arrival_seconds,
    d.stop_sequence AS first_sequence, a.stop_sequence AS last_sequence
FROM (SELECT * FROM ranked WHERE from_start = 1) d
JOIN (SELECT * FROM ranked WHERE from_end = 1) a USING (feed_id, trip_id)
