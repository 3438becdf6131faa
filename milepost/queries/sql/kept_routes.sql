SELECT * FROM gtfs_routes
WHERE route_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, route_id ORDER BY route_type, route_short_name, route_long_name, route_desc, distance, emissions
) = 1
