WITH near AS (
    SELECT icao_code, station_id, station_name,
        2 * 6371.0 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))) AS distance_km
    FROM airports_clean JOIN train_stations ON latitude BETWEEN lat - 1 AND lat + 1
    WHERE distance_km <= 50
)
SELECT icao_code, station_id, station_name, distance_km, count(station_id) OVER (PARTITION BY icao_code) AS candidates
FROM airports_clean LEFT JOIN near USING (icao_code)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND lat <> 0 AND lon <> 0
QUALIFY row_number() OVER (PARTITION BY icao_code ORDER BY distance_km, station_id) = 1
