WITH RECURSIVE family AS (
    SELECT s.feed_id, s.stop_id, p.stop_id AS parent
    FROM kept_stops s
    LEFT JOIN (SELECT * FROM kept_stops WHERE lower(stop_id) NOT IN ('', 'nan')) p
        ON p.feed_id = s.feed_id AND p.stop_id = trim(s.parent_station, ' ')
), descent AS (
    SELECT feed_id, stop_id, stop_id AS root_stop_id, 0 AS depth FROM family WHERE parent IS NULL
    UNION ALL
    SELECT f.feed_id, f.stop_id, root_stop_id, depth + 1
    FROM descent d JOIN family f ON f.feed_id = d.feed_id AND f.parent = d.stop_id
)
SELECT feed_id, stop_id, root_stop_id, depth, root_stop_id IS NULL AS is_cyclic
FROM family LEFT JOIN descent USING (feed_id, stop_id)
