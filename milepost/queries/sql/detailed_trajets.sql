SELECT t.*, type_transport, specificite, train_type,
    d.station_name AS departure_station_name, d.latitude AS departure_latitude, d.longitude AS departure_longitude,
    d.pays AS departure_pays,
    a.station_name AS arrival_station_name, a.latitude AS arrival_latitude, a.longitude AS arrival_longitude,
    a.pays AS arrival_pays
FROM transport_mart_load t
JOIN transport_vehicles v ON v.vehicule_id = t.vehicule_id
JOIN transport_stations d ON d.station_id = departure_station_id
JOIN transport_stations a ON a.station_id = arrival_station_id
