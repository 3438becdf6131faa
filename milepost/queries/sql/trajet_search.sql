SELECT request, row_number() OVER (PARTITION BY request ORDER BY trajet_id) AS position,
    * EXCLUDE (request)
FROM (
    SELECT 'intercity' AS request, * FROM detailed_trajets
    WHERE specificite ILIKE '%interc%' AND distance_km BETWEEN 200 AND 800
    UNION ALL
    SELECT 'sleeper' AS request, * FROM detailed_trajets
    WHERE train_type = 105 AND is_night
    UNION ALL
    SELECT 'short_air' AS request, * FROM detailed_trajets
    WHERE type_transport = 'avion' AND 'DE' IN (departure_pays, arrival_pays) AND distance_km <= 500
)
QUALIFY position <= 1000
