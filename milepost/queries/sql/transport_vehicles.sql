SELECT row_number() OVER (ORDER BY type_transport, specificite NULLS FIRST, train_type NULLS FIRST) AS vehicule_id, *
FROM (SELECT DISTINCT transport_type AS type_transport, specificite, train_type FROM transport_trips)
