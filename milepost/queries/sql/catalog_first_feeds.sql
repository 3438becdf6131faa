SELECT country, row_number() OVER (PARTITION BY country ORDER BY row_no)::INTEGER AS position, row_no, url
FROM catalog_entries
WHERE country IN ('AT', 'BE', 'DE', 'DK', 'ES', 'FI', 'FR', 'GB', 'IT', 'NL', 'NO', 'PL', 'SE')
    AND (url ILIKE '%.zip' OR url ILIKE '%.csv' OR url ILIKE '%gtfs%')
QUALIFY position <= 3
