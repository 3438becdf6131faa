SELECT unnest([lower(departure_station), lower(arrival_station)]) AS station,
    unnest([lower(arrival_station), lower(departure_station)]) AS neighbour, distance_km
FROM rail_links
WHERE lower(departure_station) NOT IN ('', 'nan') AND lower(arrival_station) NOT IN ('', 'nan')
