SELECT request, row_number() OVER (PARTITION BY request ORDER BY station_name, station_id) AS position,
    * EXCLUDE (request)
FROM (
    SELECT 'train_fr' AS request, * FROM transport_stations
    WHERE pays = 'FR' AND station_id IN (SELECT station_id FROM train_stations)
    UNION ALL
    SELECT 'central' AS request, * FROM transport_stations
    WHERE station_name ILIKE '%central%'
)
QUALIFY position <= 5000
