SELECT row_number() OVER (ORDER BY station_name NULLS FIRST, latitude, longitude, pays NULLS FIRST) AS station_id,
    stop_id, station_name, latitude, longitude, pays
FROM (
    SELECT * FROM transport_trip_ends
    QUALIFY row_number() OVER (
        PARTITION BY lower(station_name), latitude, longitude, pays ORDER BY stop_id, station_name
    ) = 1
)
