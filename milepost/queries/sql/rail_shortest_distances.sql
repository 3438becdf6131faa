WITH RECURSIVE reached (station, hub, distance_km, legs) USING KEY (station) AS (
    SELECT station, station, 0::BIGINT, 0
    FROM (
        SELECT station FROM network_edges GROUP BY 1
        ORDER BY count(DISTINCT nullif(neighbour, station)) DESC, station LIMIT 1
    )
    UNION ALL
    SELECT e.neighbour, r.hub,
        min(least(r.distance_km + e.distance_km, known.distance_km)), min(least(r.legs + 1, known.legs))
    FROM reached r
    JOIN network_edges e ON e.station = r.station
    LEFT JOIN recurring.reached known ON known.station = e.neighbour
    WHERE known.station IS NULL OR r.distance_km + e.distance_km < known.distance_km OR r.legs + 1 < known.legs
    GROUP BY 1, 2
)
SELECT * FROM reached
