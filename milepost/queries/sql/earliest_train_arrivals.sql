WITH RECURSIVE services AS (
    SELECT feed_id, service_id FROM weekly_patterns
    WHERE wednesday = '1' AND DATE '2025-03-12' BETWEEN first_day AND final_day
    UNION
    SELECT feed_id, service_id FROM calendar_exceptions WHERE exception_type = '1' AND on_day = DATE '2025-03-12'
    EXCEPT
    SELECT feed_id, service_id FROM calendar_exceptions WHERE exception_type = '2' AND on_day = DATE '2025-03-12'
), running AS (
    SELECT feed_id, trip_id FROM kept_trips JOIN services USING (feed_id, service_id)
), hub AS (
    SELECT lat AS hub_lat, lon AS hub_lon FROM station_calls JOIN running USING (feed_id, trip_id)
    GROUP BY lat, lon ORDER BY count(*) DESC, lat, lon LIMIT 1
), usable AS MATERIALIZED (
    SELECT * FROM train_rides JOIN running USING (feed_id, trip_id) WHERE arrival >= departure
), reached (lat, lon, arrival_seconds, rides) AS (
    SELECT to_lat, to_lon, arrival, 1
    FROM usable JOIN hub ON from_lat = hub_lat AND from_lon = hub_lon AND departure >= 21600
    UNION
    SELECT to_lat, to_lon, arrival, rides + 1
    FROM reached JOIN usable ON from_lat = lat AND from_lon = lon AND departure >= arrival_seconds + 300
)
SELECT lat, lon, hub_lat, hub_lon, arrival_seconds, rides
FROM reached JOIN hub ON lat <> hub_lat OR lon <> hub_lon
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY arrival_seconds, rides) = 1
