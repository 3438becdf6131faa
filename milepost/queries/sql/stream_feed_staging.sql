SELECT feed_id, url, s.* EXCLUDE (feed_id) FROM rail_segments s JOIN newest_per_source USING (feed_id)
