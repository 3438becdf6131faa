SELECT row_number() OVER (ORDER BY origin DESC, feed_id, country)::INTEGER AS position, origin, url, operator, country
FROM (
    SELECT 'configured' AS origin, url, operator, country, feed_id FROM newest_downloads
    WHERE upper(trim(coalesce(country, ''), ' ')) IN (
        '', 'FRANCE', 'GERMANY', 'GREAT-BRITAIN', 'AT', 'BE', 'DE', 'DK', 'ES', 'FR', 'GB', 'IT', 'NL', 'NO', 'PL', 'SE'
    )
    UNION ALL
    SELECT 'catalog', url, operator, country, NULL FROM catalog_top_feeds
)
QUALIFY position <= 40
