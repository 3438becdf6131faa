SELECT source, url, country,
    (SELECT count(*) FROM extracted_trips t WHERE t.source = s.source) AS extracted,
    (SELECT count(*) FROM transport_trips t WHERE t.source = s.source) AS after_filter
FROM (
    SELECT feed_id::VARCHAR AS source, url, default_country AS country FROM feeds JOIN feed_countries USING (feed_id)
    UNION ALL SELECT 'flights', NULL, NULL
) s
