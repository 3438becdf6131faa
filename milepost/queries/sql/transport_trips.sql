SELECT * EXCLUDE (direct_km) FROM measured_trips WHERE distance_km >= 100
