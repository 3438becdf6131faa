SELECT specificite, least(departure_stop_id, arrival_stop_id) AS airport_a,
    greatest(departure_stop_id, arrival_stop_id) AS airport_b,
    min(distance_km) AS distance_km, min(co2_kg) AS co2_kg, min(first_seen) AS first_flown, max(first_seen) AS last_flown
FROM long_flights GROUP BY 1, 2, 3
