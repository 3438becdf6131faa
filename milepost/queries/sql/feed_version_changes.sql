WITH pairs AS (
    SELECT feed_id AS later, lag(feed_id) OVER (PARTITION BY url ORDER BY fetched_at, feed_id) AS earlier, url
    FROM feeds QUALIFY earlier IS NOT NULL
), summaries AS (
    SELECT feed_id, trip_id, [departure_stop_id, arrival_stop_id, departure_time, arrival_time, calls::VARCHAR] AS shape
    FROM trip_endpoints
)
SELECT later AS feed_id, trip_id, earlier AS previous_feed_id, url,
    CASE WHEN was.shape IS NULL THEN 'added' WHEN now.shape IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT * FROM pairs JOIN summaries ON feed_id = earlier) was
FULL JOIN (SELECT * FROM pairs JOIN summaries ON feed_id = later) now USING (later, earlier, url, trip_id)
WHERE was.shape IS DISTINCT FROM now.shape
