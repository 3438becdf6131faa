SELECT request, row_number() OVER (PARTITION BY request ORDER BY station_name, station_key) AS position,
    * EXCLUDE (request)
FROM (
    SELECT 'de' AS request, * FROM rail_dim_station
    WHERE country_code = 'DE'
    UNION ALL
    SELECT 'central' AS request, * FROM rail_dim_station
    WHERE station_name ILIKE '%central%'
)
QUALIFY position <= 5000
