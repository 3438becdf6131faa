SELECT request, row_number() OVER (PARTITION BY request ORDER BY vehicule_id) AS position,
    * EXCLUDE (request)
FROM (
    SELECT 'named' AS request, * FROM transport_vehicles
    WHERE type_transport = 'train' AND specificite ILIKE '%er%'
    UNION ALL
    SELECT 'high_speed' AS request, * FROM transport_vehicles
    WHERE train_type = 101
)
QUALIFY position <= 5000
