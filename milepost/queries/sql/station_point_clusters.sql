WITH RECURSIVE placed AS (
    SELECT feed_id, stop_id,
        [round(lat::VARCHAR::DECIMAL(38, 25), 4)::DOUBLE, round(lon::VARCHAR::DECIMAL(38, 25), 4)::DOUBLE]
            AS point
    FROM valid_stops
), points AS (
    SELECT DISTINCT point, point[1] AS lat, point[2] AS lon, floor(point[1] * 1000)::INTEGER AS band FROM placed
), near AS MATERIALIZED (
    SELECT a.point, b.point AS other
    FROM points a
    JOIN (SELECT * REPLACE (unnest([band - 1, band, band + 1]) AS band) FROM points) b USING (band)
    WHERE 2 * 6371.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 0.1
), labelled (point, lowest) USING KEY (point) AS (
    SELECT point, point FROM points
    UNION ALL
    SELECT n.other, min(l.lowest)
    FROM labelled l
    JOIN near n ON n.point = l.point
    JOIN recurring.labelled known ON known.point = n.other
    WHERE l.lowest < known.lowest GROUP BY 1
)
SELECT feed_id, stop_id, lowest[1] AS cluster_lat, lowest[2] AS cluster_lon,
    count(*) OVER members AS cluster_stops, count(DISTINCT feed_id) OVER members AS cluster_feeds
FROM placed JOIN labelled USING (point)
WINDOW members AS (PARTITION BY lowest)
