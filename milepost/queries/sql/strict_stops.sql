SELECT * FROM valid_stops WHERE abs(lat) >= 10 OR abs(lon) >= 10
