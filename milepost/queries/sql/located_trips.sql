SELECT *,
    2 * 6371.0 * asin(sqrt(pow(sin(radians(arrival_lat - departure_lat) / 2), 2)
        + cos(radians(departure_lat)) * cos(radians(arrival_lat)) * pow(sin(radians(arrival_lon - departure_lon) / 2), 2)))
        AS direct_km
FROM extracted_trips
WHERE departure_lat BETWEEN -90 AND 90 AND departure_lon BETWEEN -180 AND 180 AND departure_lat <> 0 AND departure_lon <> 0
    AND arrival_lat BETWEEN -90 AND 90 AND arrival_lon BETWEEN -180 AND 180 AND arrival_lat <> 0 AND arrival_lon <> 0
