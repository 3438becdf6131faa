SELECT *, regexp_full_match(departure_time, '(2[0-3]|0[0-5]):[0-5][0-9]:[0-5][0-9]') AS is_night
FROM single_segments
WHERE COLUMNS('^(departure|arrival)_(stop_id|time|lat|lon)$') IS NOT NULL
