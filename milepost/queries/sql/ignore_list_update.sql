SELECT url, coalesce(listed, false) AS was_listed, coalesce(barren, false) AS is_barren
FROM (SELECT url, true AS listed FROM ignored_urls)
FULL JOIN (
    SELECT url, true AS barren FROM newest_downloads WHERE feed_id::VARCHAR NOT IN (SELECT source FROM transport_trips)
) USING (url)
