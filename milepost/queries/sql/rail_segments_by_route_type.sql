SELECT * FROM rail_segments s
WHERE feed_id NOT IN (SELECT feed_id FROM gtfs_routes)
    OR (EXISTS (SELECT 1 FROM gtfs_routes r WHERE r.feed_id = s.feed_id AND r.route_id = s.route_id)
        AND (route_type IS NULL OR route_type IN (2, 1100) OR route_type BETWEEN 100 AND 117))
