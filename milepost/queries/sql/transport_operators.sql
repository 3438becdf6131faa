SELECT coalesce(specificite, type_transport) AS operator_id,
    count(*) FILTER (WHERE train_type = 105) > 0 AS is_night_operator
FROM transport_vehicles GROUP BY 1
