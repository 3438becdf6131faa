WITH measured AS (
    SELECT *
        REPLACE (coalesce(distance_km, direct_km * CASE transport_type WHEN 'train' THEN 1.3 ELSE 1 END) AS distance_km)
    FROM located_trips
)
SELECT * REPLACE (
    substr(specificite, 1, 256) AS specificite,
    coalesce(co2_kg, distance_km * CASE
        WHEN transport_type = 'avion' THEN 0.1008
        WHEN specificite = 'TGV' OR train_type = 101 THEN 0.0029
        WHEN specificite IN ('Intercite', 'Intercity') OR train_type IN (102, 103) THEN 0.009
        WHEN specificite = 'RER' OR train_type = 109 THEN 0.0277
        ELSE 0.009 END) AS co2_kg
)
FROM measured
