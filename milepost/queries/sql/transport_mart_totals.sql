SELECT count(*) AS total_trajets,
    (SELECT count(*) FROM transport_vehicles) AS total_vehicules,
    (SELECT count(*) FROM transport_stations) AS total_stations,
    count(*) FILTER (WHERE is_night) AS night_trajets
FROM transport_mart_load
