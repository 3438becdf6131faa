SELECT * FROM feeds
QUALIFY row_number() OVER (PARTITION BY url, operator, country ORDER BY fetched_at DESC, feed_id DESC) = 1
