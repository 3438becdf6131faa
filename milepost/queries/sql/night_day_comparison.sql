SELECT coalesce(departure_country, '') AS country,
    CASE WHEN transport_type = 'avion' THEN 'plane' WHEN is_night THEN 'night_train' ELSE 'day_train' END AS kind,
    count(*) AS trips, count(*) FILTER (WHERE departure_country <> arrival_country) AS cross_border_trips,
    sum(distance_km) AS total_km, sum(co2_kg) AS total_co2_kg, median(distance_km) AS median_km,
    100 * total_co2_kg / total_km AS co2_per_100km
FROM transport_trips GROUP BY 1, 2
