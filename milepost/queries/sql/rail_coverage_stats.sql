SELECT count(*) AS total_trips,
    count(*) FILTER (WHERE is_night) AS night_trips,
    coalesce((20000 * night_trips + total_trips) // nullif(2 * total_trips, 0) / 10000, 0) AS night_ratio,
    count(*) FILTER (WHERE is_cross_border) AS cross_border_trips,
    coalesce((20000 * cross_border_trips + total_trips) // nullif(2 * total_trips, 0) / 10000, 0) AS cross_border_ratio
FROM rail_links
