WITH judged AS (
    SELECT *,
        round(1.3 * (2 * 6371.0 * asin(sqrt(pow(sin(radians(arrival_lat - departure_lat) / 2), 2)
            + cos(radians(departure_lat)) * cos(radians(arrival_lat)) * pow(sin(radians(arrival_lon - departure_lon) / 2), 2)))
        )) AS km,
        CASE WHEN departure_stop_id IS NULL OR arrival_stop_id IS NULL
                OR departure_time IS NULL OR arrival_time IS NULL THEN 1
            WHEN km IS NULL THEN 2 WHEN km = 0 THEN 3 WHEN km < 100 THEN 4 ELSE 5 END AS outcome
    FROM single_segments
)
SELECT coalesce(country, '') AS country, operator, count(*) AS total,
    count(*) FILTER (WHERE route_type IS NULL) AS route_type_missing,
    count(*) FILTER (WHERE route_type NOT IN (2, 1100) AND route_type NOT BETWEEN 100 AND 117) AS route_type_disallowed,
    count(*) FILTER (WHERE outcome = 1) AS missing_critical,
    count(*) FILTER (WHERE outcome = 2) AS invalid_coords,
    count(*) FILTER (WHERE outcome = 3) AS distance_invalid,
    count(*) FILTER (WHERE outcome = 4) AS distance_lt_min,
    count(*) FILTER (WHERE outcome = 5) AS passed
FROM judged GROUP BY 1, 2
