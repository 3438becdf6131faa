SELECT * FROM transport_stations
WHERE station_id IN (
    SELECT unnest([departure_station_id, arrival_station_id]) FROM detailed_trajets WHERE type_transport = 'train'
)
