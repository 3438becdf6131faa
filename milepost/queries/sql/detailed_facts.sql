SELECT fact_trip_key, c.country_code AS country, o.operator_id AS operator, trip_business_id AS trip_id, route_id,
    d.station_name AS departure_station, d.station_lat AS departure_lat, d.station_lon AS departure_lon, departure_time,
    a.station_name AS arrival_station, a.station_lat AS arrival_lat, a.station_lon AS arrival_lon, arrival_time,
    date_value AS departure_date, is_night, is_cross_border
FROM rail_mart_database_load
LEFT JOIN rail_dim_country c USING (country_key)
LEFT JOIN rail_dim_operator o USING (operator_key)
LEFT JOIN rail_dim_route USING (route_key)
LEFT JOIN rail_dim_station d ON d.station_key = departure_station_key
LEFT JOIN rail_dim_station a ON a.station_key = arrival_station_key
