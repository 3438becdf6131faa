SELECT make_timestamp(epoch_us(first_seen))::DATE AS day, departure_country, count(*) AS flights,
    count(*) FILTER (WHERE departure_country <> arrival_country) AS cross_border,
    sum(distance_km) AS total_km, 0.1008 * total_km AS co2_kg
FROM long_flights WHERE first_seen IS NOT NULL GROUP BY 1, 2
