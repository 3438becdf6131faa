SELECT * FROM gtfs_stops
WHERE stop_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, stop_id ORDER BY stop_name, stop_lat, stop_lon, stop_country, parent_station, location_type
) = 1
