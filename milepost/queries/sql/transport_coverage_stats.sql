SELECT scope, count(trajet_id) AS total_trips,
    count(*) FILTER (WHERE is_night) AS night_trips,
    coalesce((20000 * night_trips + total_trips) // nullif(2 * total_trips, 0) / 10000, 0) AS night_ratio,
    count(*) FILTER (WHERE departure_pays <> arrival_pays) AS cross_border_trips,
    coalesce((20000 * cross_border_trips + total_trips) // nullif(2 * total_trips, 0) / 10000, 0) AS cross_border_ratio
FROM (VALUES ('all'), ('train'), ('avion')) scopes (scope)
LEFT JOIN scoped_trajets USING (scope)
GROUP BY scope
