SELECT request, row_number() OVER (PARTITION BY request ORDER BY trajet_id) AS position,
    trajet_id, coalesce(departure_pays, arrival_pays) AS country, coalesce(specificite, type_transport) AS operator,
    type_transport, specificite,
    departure_station_name AS departure_station, departure_latitude AS departure_lat,
    departure_longitude AS departure_lon,
    arrival_station_name AS arrival_station, arrival_latitude AS arrival_lat, arrival_longitude AS arrival_lon,
    distance_km, co2_kg, is_night, coalesce(departure_pays <> arrival_pays, false) AS is_cross_border
FROM (
    SELECT 'night_fr' AS request, * FROM detailed_trajets
    WHERE is_night AND 'FR' IN (departure_pays, arrival_pays)
    UNION ALL
    SELECT 'tgv' AS request, * FROM detailed_trajets
    WHERE type_transport = 'train' AND (specificite ILIKE '%tgv%' OR specificite ILIKE '%inoui%')
    UNION ALL
    SELECT 'ter' AS request, * FROM detailed_trajets
    WHERE coalesce(specificite, type_transport) = 'TER'
    UNION ALL
    SELECT 'air' AS request, * FROM detailed_trajets
    WHERE type_transport = 'avion' AND departure_station_name ILIKE '%airport%'
        AND arrival_station_name ILIKE '%international%'
)
QUALIFY (position - 1) // 100 = CASE request WHEN 'air' THEN 1 ELSE 0 END
