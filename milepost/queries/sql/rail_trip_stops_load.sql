WITH chosen AS (
    SELECT rail_country AS country_code, f.operator AS operator_id, c.trip_id, stop_sequence, c.stop_id, stop_name,
        lat AS stop_lat, lon AS stop_lon, arrival_time, departure_time, service_date AS date_value
    FROM stop_times_clean c
    JOIN feeds f ON f.feed_id = c.feed_id
    JOIN feed_countries n ON n.feed_id = c.feed_id
    JOIN strict_stops s ON s.feed_id = c.feed_id AND s.stop_id = c.stop_id
    LEFT JOIN kept_trips t ON t.feed_id = c.feed_id AND t.trip_id = c.trip_id
    LEFT JOIN service_dates d ON d.feed_id = c.feed_id AND d.service_id = t.service_id
    WHERE c.feed_id IN (SELECT feed_id FROM gtfs_trips)
    QUALIFY row_number() OVER (
        PARTITION BY c.trip_id, service_date, stop_sequence ORDER BY c.feed_id, c.stop_id, arrival_time, departure_time
    ) = 1
)
SELECT row_number() OVER (ORDER BY trip_id, date_value NULLS FIRST, stop_sequence) AS trip_stop_key, * FROM chosen
