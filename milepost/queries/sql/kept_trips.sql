SELECT * FROM gtfs_trips
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, trip_id ORDER BY route_id, service_id, trip_short_name, distance, emissions
) = 1
