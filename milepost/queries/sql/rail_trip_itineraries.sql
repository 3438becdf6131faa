SELECT fact_trip_key,
    row_number() OVER (PARTITION BY fact_trip_key ORDER BY stop_sequence, trip_stop_key)::INTEGER AS position,
    stop_sequence, stop_id, stop_name, stop_lat, stop_lon, s.arrival_time, s.departure_time, date_value
FROM detailed_facts f
JOIN rail_trip_stops_load s ON s.trip_id = f.trip_id AND s.operator_id = f.operator AND s.country_code = f.country
