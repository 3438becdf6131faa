SELECT station_name, lat_e4 / 10000 AS lat, lon_e4 / 10000 AS lon, count(*) AS votes,
    (sum(count(*)) OVER namesakes)::BIGINT AS total_votes, count(*) OVER namesakes AS points
FROM segment_ends JOIN canonical_station_names USING (lat_e4, lon_e4)
GROUP BY station_name, lat_e4, lon_e4
WINDOW namesakes AS (PARTITION BY station_name)
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY count(*) DESC, bool_or(departs) DESC, lat_e4, lon_e4) = 1
