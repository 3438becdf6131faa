WITH RECURSIVE labelled (station, component) USING KEY (station) AS (
    SELECT DISTINCT station, station FROM network_edges
    UNION ALL
    SELECT e.neighbour, min(l.component)
    FROM labelled l
    JOIN network_edges e ON e.station = l.station
    JOIN recurring.labelled known ON known.station = e.neighbour
    WHERE l.component < known.component GROUP BY 1
)
SELECT station, component, count(*) OVER island AS stations, (sum(count(*)) OVER island // 2)::BIGINT AS links
FROM labelled JOIN network_edges USING (station)
GROUP BY station, component
WINDOW island AS (PARTITION BY component)
