SELECT t.* EXCLUDE (direct_km) REPLACE (
    CASE source WHEN 'flights' THEN departure_country ELSE d.checked_country END AS departure_country,
    CASE source WHEN 'flights' THEN arrival_country ELSE a.checked_country END AS arrival_country
)
FROM measured_trips t
LEFT JOIN stop_country_box_check d ON d.feed_id::VARCHAR = source AND d.stop_id = departure_stop_id
LEFT JOIN stop_country_box_check a ON a.feed_id::VARCHAR = source AND a.stop_id = arrival_stop_id
WHERE direct_km >= 100 AND distance_km > 0
