SELECT feed_id, service_id, coalesce(added, begins) AS service_date,
    CASE WHEN added IS NOT NULL THEN 'added' WHEN begins IS NOT NULL THEN 'calendar' END AS origin
FROM (SELECT feed_id, service_id, min(first_day) AS begins FROM weekly_patterns GROUP BY ALL)
FULL JOIN (
    SELECT feed_id, service_id, min(on_day) FILTER (WHERE exception_type = '1') AS added
    FROM calendar_exceptions GROUP BY ALL
) USING (feed_id, service_id)
