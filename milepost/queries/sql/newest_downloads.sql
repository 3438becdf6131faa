SELECT * FROM feeds
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, feed_id DESC) = 1
