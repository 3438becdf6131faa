WITH located AS (
    SELECT feed_id, trip_id, stop_sequence, lat, lon
    FROM stop_times_clean
    JOIN valid_stops USING (feed_id, stop_id)
    JOIN timetable_trips USING (feed_id, trip_id)
    WHERE transport_type = 'train'
    QUALIFY row_number() OVER (PARTITION BY feed_id, trip_id, stop_sequence ORDER BY stop_id) = 1
), steps AS (
    SELECT *, lag(lat) OVER trip AS y, lag(lon) OVER trip AS x, first(lat) OVER trip AS y0, first(lon) OVER trip AS x0
    FROM located WINDOW trip AS (PARTITION BY feed_id, trip_id ORDER BY stop_sequence)
), hops AS (
    SELECT *,
        2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - y) / 2), 2)
            + cos(radians(y)) * cos(radians(lat)) * pow(sin(radians(lon - x) / 2), 2))) AS hop,
        2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - y0) / 2), 2)
            + cos(radians(y0)) * cos(radians(lat)) * pow(sin(radians(lon - x0) / 2), 2))) AS from_start
    FROM steps
)
SELECT feed_id, trip_id, count(*) AS calls, sum(hop) AS path_km, max(hop) AS longest_hop_km,
    arg_max(from_start, stop_sequence) AS direct_km, CASE WHEN direct_km >= 1 THEN path_km / direct_km END AS detour
FROM hops GROUP BY 1, 2 HAVING count(*) >= 2
