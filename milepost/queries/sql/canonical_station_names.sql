SELECT lat_e4, lon_e4, station AS station_name, count(*) AS votes,
    (sum(count(*)) OVER place)::BIGINT AS total_votes, count(*) OVER place AS spellings
FROM segment_ends WHERE lower(station) NOT IN ('', 'nan')
GROUP BY lat_e4, lon_e4, station
WINDOW place AS (PARTITION BY lat_e4, lon_e4)
QUALIFY row_number() OVER (PARTITION BY lat_e4, lon_e4 ORDER BY count(*) DESC, length(station) DESC, station) = 1
