WITH single AS (
    SELECT * REPLACE (coalesce(departure_time, arrival_time) AS departure_time)
    FROM rail_segments_by_route_type
    QUALIFY row_number() OVER (PARTITION BY trip_id, departure_stop_id, arrival_stop_id, service_date ORDER BY feed_id) = 1
), checked AS (
    SELECT *, regexp_full_match(departure_time, '(2[0-3]|0[0-5]):[0-5][0-9]:[0-5][0-9]')
        OR route_type IS NOT DISTINCT FROM 105 AS is_night
    FROM single
    WHERE COLUMNS('^(departure|arrival)_(stop_id|time|lat|lon)$') IS NOT NULL
        AND CASE WHEN trim(departure_stop_id, ' ') = trim(arrival_stop_id, ' ') THEN 'same_stop'
            WHEN departure_station <> '' AND lower(departure_station) = lower(arrival_station) THEN 'same_name'
            WHEN departure_lat = arrival_lat AND departure_lon = arrival_lon THEN 'same_point' END IS NULL
), voters AS (
    SELECT feed_id, trip_id, true AS departs, departure_station AS station,
        (round(departure_lat::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lat_e4,
        (round(departure_lon::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lon_e4
    FROM checked WHERE country IN ('FR', 'DE')
    UNION ALL
    SELECT feed_id, trip_id, false AS departs, arrival_station AS station,
        (round(arrival_lat::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lat_e4,
        (round(arrival_lon::VARCHAR::DECIMAL(38, 25), 4) * 10000)::INTEGER AS lon_e4
    FROM checked WHERE country IN ('FR', 'DE')
), won_names AS (
    SELECT lat_e4, lon_e4, station AS station_name, count(*) AS votes,
        (sum(count(*)) OVER place)::BIGINT AS total_votes, count(*) OVER place AS spellings
    FROM voters WHERE lower(station) NOT IN ('', 'nan')
    GROUP BY lat_e4, lon_e4, station
    WINDOW place AS (PARTITION BY lat_e4, lon_e4)
    QUALIFY row_number() OVER (PARTITION BY lat_e4, lon_e4 ORDER BY count(*) DESC, length(station) DESC, station) = 1
), won_points AS (
    SELECT station_name, lat_e4 / 10000 AS lat, lon_e4 / 10000 AS lon, count(*) AS votes,
        (sum(count(*)) OVER namesakes)::BIGINT AS total_votes, count(*) OVER namesakes AS points
    FROM voters JOIN won_names USING (lat_e4, lon_e4)
    GROUP BY station_name, lat_e4, lon_e4
    WINDOW namesakes AS (PARTITION BY station_name)
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY count(*) DESC, bool_or(departs) DESC, lat_e4, lon_e4) = 1
), links AS (
    WITH elected AS (
        SELECT feed_id, trip_id, departs, station_name, lat, lon
        FROM voters
        JOIN won_names USING (lat_e4, lon_e4)
        JOIN won_points USING (station_name)
    ), unified AS (
        SELECT s.* REPLACE (
            coalesce(d.station_name, departure_station) AS departure_station,
            coalesce(d.lat, departure_lat) AS departure_lat, coalesce(d.lon, departure_lon) AS departure_lon,
            coalesce(a.station_name, arrival_station) AS arrival_station,
            coalesce(a.lat, arrival_lat) AS arrival_lat, coalesce(a.lon, arrival_lon) AS arrival_lon
        )
        FROM checked s
        LEFT JOIN elected d ON d.feed_id = s.feed_id AND d.trip_id = s.trip_id AND d.departs
        LEFT JOIN elected a ON a.feed_id = s.feed_id AND a.trip_id = s.trip_id AND NOT a.departs
    )
    SELECT *,
        round(1.3 * (2 * 6371.0 * asin(sqrt(pow(sin(radians(arrival_lat - departure_lat) / 2), 2)
            + cos(radians(departure_lat)) * cos(radians(arrival_lat)) * pow(sin(radians(arrival_lon - departure_lon) / 2), 2)))
        ))::INTEGER AS distance_km
    FROM unified WHERE distance_km > 0
    QUALIFY row_number() OVER (
        PARTITION BY country, operator,
            list_sort([lower(coalesce(departure_station, '')), lower(coalesce(arrival_station, ''))])
        ORDER BY feed_id, trip_id
    ) = 1
), operators AS (
    SELECT row_number() OVER (ORDER BY operator_id) AS operator_key, operator_id,
        CASE WHEN linked THEN operator_id ELSE listed_name END AS operator_name,
        coalesce(link_country, listed_country) AS operator_country, coalesce(listed, false) AS is_night_operator
    FROM (SELECT operator AS operator_id, min(country) AS link_country, true AS linked FROM links GROUP BY 1)
    FULL JOIN (
        SELECT operator_id, min(operator_name) AS listed_name,
            min(coalesce(code, nullif(operator_country, ''))) AS listed_country, true AS listed
        FROM night_operators LEFT JOIN country_spellings ON spelling = lower(nullif(operator_country, ''))
        WHERE operator_id IS NOT NULL GROUP BY 1
    ) USING (operator_id)
), routes AS (
    SELECT row_number() OVER (ORDER BY route_id, operator, country NULLS FIRST) AS route_key,
        route_id, operator AS operator_id, country AS country_code, min(route_type) AS route_type
    FROM links WHERE route_id IS NOT NULL GROUP BY route_id, operator, country
), stations AS (
    WITH chosen AS (
        SELECT * FROM (
            SELECT departure_stop_id, departure_station, departure_lat, departure_lon, country FROM links
            UNION ALL
            SELECT arrival_stop_id, arrival_station, arrival_lat, arrival_lon, country FROM links
        ) ends (stop_id, station_name, station_lat, station_lon, country_code)
        QUALIFY row_number() OVER (PARTITION BY stop_id, country_code ORDER BY station_name, station_lat, station_lon) = 1
    )
    SELECT row_number() OVER (ORDER BY stop_id, country_code NULLS FIRST) AS station_key, *
    FROM chosen
    WHERE station_lat <> 0 AND station_lon <> 0 AND (abs(station_lat) >= 10 OR abs(station_lon) >= 10)
), times AS (
    WITH parts AS (
        SELECT DISTINCT time_value,
            time_value[1:2]::INTEGER AS hour, time_value[4:5]::INTEGER AS minute, time_value[7:8]::INTEGER AS second
        FROM (SELECT unnest([departure_time, arrival_time]) AS time_value FROM links)
        WHERE regexp_full_match(time_value, '[0-2][0-9]:[0-5][0-9]:[0-5][0-9]')
    )
    SELECT 3600 * hour + 60 * minute + second AS time_key, *, hour >= 20 OR hour < 6 AS is_night FROM parts
)
SELECT row_number() OVER (ORDER BY feed_id, trip_id) AS fact_trip_key, country_key, operator_key, route_key,
    ds.station_key AS departure_station_key, ss.station_key AS arrival_station_key,
    dt.time_key AS departure_time_key, st.time_key AS arrival_time_key,
    strftime(service_date, '%Y%m%d')::INTEGER AS date_key,
    trip_id AS trip_business_id, l.is_night, is_cross_border, distance_km
FROM links l
LEFT JOIN rail_dim_country c ON c.country_code = l.country
LEFT JOIN operators o ON o.operator_id = l.operator
LEFT JOIN routes r ON r.route_id = l.route_id AND r.operator_id = l.operator AND r.country_code = l.country
LEFT JOIN stations ds ON ds.stop_id = departure_stop_id AND ds.country_code = l.country
LEFT JOIN stations ss ON ss.stop_id = arrival_stop_id AND ss.country_code = l.country
LEFT JOIN times dt ON dt.time_value = departure_time
LEFT JOIN times st ON st.time_value = arrival_time
