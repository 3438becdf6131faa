WITH running AS (
    SELECT feed_id, service_id, on_day
    FROM weekly_patterns
    JOIN (SELECT DATE '2025-01-01' + n::INTEGER AS on_day FROM range(365) steps (n))
        ON on_day BETWEEN first_day AND final_day
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(on_day)] = '1'
    UNION
    SELECT feed_id, service_id, on_day FROM calendar_exceptions WHERE exception_type = '1' AND year(on_day) = 2025
    EXCEPT
    SELECT feed_id, service_id, on_day FROM calendar_exceptions WHERE exception_type = '2'
)
SELECT on_day AS day, coalesce(departure_country, '') AS country, count(*) AS trains,
    count(*) FILTER (WHERE is_night) AS night_trains, sum(distance_km) AS train_km, sum(co2_kg) AS co2_kg
FROM transport_trips t
JOIN kept_trips k ON k.feed_id::VARCHAR = t.source AND k.trip_id = t.trip_id
JOIN running r ON r.feed_id = k.feed_id AND r.service_id = k.service_id
WHERE transport_type = 'train' AND k.feed_id IN (SELECT feed_id FROM newest_downloads)
GROUP BY 1, 2
