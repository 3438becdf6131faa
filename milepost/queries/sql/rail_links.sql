SELECT * FROM unified_segments WHERE distance_km >= 100
QUALIFY row_number() OVER (
    PARTITION BY country, operator,
        list_sort([lower(coalesce(departure_station, '')), lower(coalesce(arrival_station, ''))])
    ORDER BY feed_id, trip_id
) = 1
