WITH points AS (
    SELECT feed_id, stop_lat AS y, stop_lon AS x,
        CASE WHEN regexp_full_match(trim(y, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(y, ',', '.')::DOUBLE END AS lat,
        CASE WHEN regexp_full_match(trim(x, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(x, ',', '.')::DOUBLE END AS lon
    FROM gtfs_stops
)
SELECT feed_id,
    (SELECT count(*) FROM gtfs_routes x WHERE x.feed_id = f.feed_id) AS routes,
    (SELECT count(*) FROM gtfs_trips x WHERE x.feed_id = f.feed_id) AS trips,
    (SELECT count(*) FROM gtfs_stop_times x WHERE x.feed_id = f.feed_id) AS stop_times,
    (SELECT count(*) FROM gtfs_stops x WHERE x.feed_id = f.feed_id) AS stops,
    feed_id IN (SELECT feed_id FROM gtfs_routes INTERSECT SELECT feed_id FROM gtfs_trips
        INTERSECT SELECT feed_id FROM gtfs_stop_times INTERSECT SELECT feed_id FROM gtfs_stops) AS is_complete,
    (SELECT count(route_id) - count(DISTINCT route_id) FROM gtfs_routes x WHERE x.feed_id = f.feed_id)
        AS repeated_routes,
    (SELECT count(trip_id) - count(DISTINCT trip_id) FROM gtfs_trips x WHERE x.feed_id = f.feed_id) AS repeated_trips,
    (SELECT count(stop_id) - count(DISTINCT stop_id) FROM gtfs_stops x WHERE x.feed_id = f.feed_id) AS repeated_stops,
    (SELECT count(*) FROM gtfs_trips x WHERE x.feed_id = f.feed_id
        AND NOT EXISTS (SELECT 1 FROM gtfs_routes y WHERE y.feed_id = x.feed_id AND y.route_id = x.route_id))
        AS unknown_routes,
    (SELECT count(*) FROM gtfs_stop_times x WHERE x.feed_id = f.feed_id
        AND NOT EXISTS (SELECT 1 FROM gtfs_trips y WHERE y.feed_id = x.feed_id AND y.trip_id = x.trip_id))
        AS unknown_trips,
    (SELECT count(*) FROM gtfs_stop_times x WHERE x.feed_id = f.feed_id
        AND NOT EXISTS (SELECT 1 FROM gtfs_stops y WHERE y.feed_id = x.feed_id AND y.stop_id = x.stop_id))
        AS unknown_stops,
    (SELECT count(*) FROM gtfs_stop_times x WHERE x.feed_id = f.feed_id
        AND TRY_CAST(regexp_extract(trim(stop_sequence, ' '), '^(-?[0-9]+)([.,][0-9]+)?$', 1) AS INTEGER) IS NULL)
        AS bad_sequences,
    (SELECT count(*) FROM points p WHERE p.feed_id = f.feed_id
        AND (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND lat <> 0 AND lon <> 0) IS NOT TRUE) AS bad_points
FROM feeds f
