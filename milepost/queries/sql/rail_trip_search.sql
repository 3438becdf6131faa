SELECT request, row_number() OVER (PARTITION BY request ORDER BY fact_trip_key) AS position,
    * EXCLUDE (request)
FROM (
    SELECT 'night_fr' AS request, * FROM detailed_facts
    WHERE is_night AND country = 'FR'
    UNION ALL
    SELECT 'central' AS request, * FROM detailed_facts
    WHERE departure_station ILIKE '%central%'
    UNION ALL
    SELECT 'second_page' AS request, * FROM detailed_facts
)
QUALIFY (position - 1) // 100 = CASE request WHEN 'second_page' THEN 1 ELSE 0 END
