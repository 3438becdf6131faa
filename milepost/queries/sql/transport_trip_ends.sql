SELECT source, trip_id, CASE WHEN trim(departure_stop_id, ' ') <> '' THEN departure_stop_id END AS stop_id,
    nullif(trim(departure_station, ' '), '') AS station_name,
    round(departure_lat::VARCHAR::DECIMAL(38, 25), 4)::DOUBLE AS latitude,
    round(departure_lon::VARCHAR::DECIMAL(38, 25), 4)::DOUBLE AS longitude,
    nullif(upper(trim(departure_country, ' ')), '') AS pays
FROM transport_trips
UNION ALL
SELECT source, trip_id, CASE WHEN trim(arrival_stop_id, ' ') <> '' THEN arrival_stop_id END AS stop_id,
    nullif(trim(arrival_station, ' '), '') AS station_name,
    round(arrival_lat::VARCHAR::DECIMAL(38, 25), 4)::DOUBLE AS latitude,
    round(arrival_lon::VARCHAR::DECIMAL(38, 25), 4)::DOUBLE AS longitude,
    nullif(upper(trim(arrival_country, ' ')), '') AS pays
FROM transport_trips
