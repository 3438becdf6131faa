WITH air AS (
    SELECT least(departure_stop_id, arrival_stop_id) AS airport_a,
        greatest(departure_stop_id, arrival_stop_id) AS airport_b, count(*) AS flights, avg(co2_kg) AS flight_co2_kg
    FROM long_flights WHERE departure_stop_id <> arrival_stop_id GROUP BY 1, 2
), trains AS (
    SELECT * FROM transport_trips WHERE transport_type = 'train'
), near AS (
    SELECT icao_code, y, x
    FROM airports_clean
    JOIN (SELECT departure_lat AS y, departure_lon AS x FROM trains UNION SELECT arrival_lat, arrival_lon FROM trains)
        ON 2 * 6371.0 * asin(sqrt(pow(sin(radians(y - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(y)) * pow(sin(radians(x - lon) / 2), 2))) <= 30
), matches AS (
    SELECT DISTINCT source, trip_id, is_night, co2_kg,
        least(d.icao_code, a.icao_code) AS airport_a, greatest(d.icao_code, a.icao_code) AS airport_b
    FROM trains
    JOIN near d ON d.y = departure_lat AND d.x = departure_lon
    JOIN near a ON a.y = arrival_lat AND a.x = arrival_lon
)
SELECT airport_a, airport_b, flights, flight_co2_kg, count(trip_id) AS train_trips,
    count(*) FILTER (WHERE is_night) AS night_trips, avg(co2_kg) AS train_co2_kg,
    flight_co2_kg - train_co2_kg AS saved_co2_kg
FROM air LEFT JOIN matches USING (airport_a, airport_b) GROUP BY 1, 2, 3, 4
