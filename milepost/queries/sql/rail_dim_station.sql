WITH chosen AS (
    SELECT * FROM (
        SELECT departure_stop_id, departure_station, departure_lat, departure_lon, country FROM rail_links
        UNION ALL
        SELECT arrival_stop_id, arrival_station, arrival_lat, arrival_lon, country FROM rail_links
    ) ends (stop_id, station_name, station_lat, station_lon, country_code)
    QUALIFY row_number() OVER (PARTITION BY stop_id, country_code ORDER BY station_name, station_lat, station_lon) = 1
)
SELECT row_number() OVER (ORDER BY stop_id, country_code NULLS FIRST) AS station_key, *
FROM chosen
WHERE station_lat <> 0 AND station_lon <> 0 AND (abs(station_lat) >= 10 OR abs(station_lon) >= 10)
