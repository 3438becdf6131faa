SELECT row_number() OVER (ORDER BY feed_id, trip_id) AS fact_trip_key, country_key, operator_key, route_key,
    ds.station_key AS departure_station_key, ss.station_key AS arrival_station_key,
    dt.time_key AS departure_time_key, st.time_key AS arrival_time_key,
    strftime(service_date, '%Y%m%d')::INTEGER AS date_key,
    trip_id AS trip_business_id, l.is_night, is_cross_border, distance_km
FROM rail_links l
LEFT JOIN rail_dim_country c ON c.country_code = l.country
LEFT JOIN rail_dim_operator o ON o.operator_id = l.operator
LEFT JOIN rail_dim_route r ON r.route_id = l.route_id AND r.operator_id = l.operator AND r.country_code = l.country
LEFT JOIN rail_dim_station ds ON ds.stop_id = departure_stop_id AND ds.country_code = l.country
LEFT JOIN rail_dim_station ss ON ss.stop_id = arrival_stop_id AND ss.country_code = l.country
LEFT JOIN rail_dim_time dt ON dt.time_value = departure_time
LEFT JOIN rail_dim_time st ON st.time_value = arrival_time
