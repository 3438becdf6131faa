SELECT 'dim_country' AS table_name, unnest([
    {column_name: 'country_key', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE country_key IS NULL
        OR country_key IN (SELECT country_key FROM rail_dim_country GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'country_code', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE country_code IS NULL
        OR country_code IN (SELECT country_code FROM rail_dim_country GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'country_code', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(country_code) > 4)},
    {column_name: 'iso3_code', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(iso3_code) > 4)}
], recursive := true)
FROM rail_dim_country
UNION ALL
SELECT 'dim_operator' AS table_name, unnest([
    {column_name: 'operator_key', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE operator_key IS NULL
        OR operator_key IN (SELECT operator_key FROM rail_dim_operator GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'operator_id', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE operator_id IS NULL
        OR operator_id IN (SELECT operator_id FROM rail_dim_operator GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'operator_id', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(operator_id) > 64)},
    {column_name: 'operator_name', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(operator_name) > 256)},
    {column_name: 'operator_country', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(operator_country) > 64)}
], recursive := true)
FROM rail_dim_operator
UNION ALL
SELECT 'dim_route' AS table_name, unnest([
    {column_name: 'route_key', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE route_key IS NULL
        OR route_key IN (SELECT route_key FROM rail_dim_route GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'route_id', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(route_id) > 128)},
    {column_name: 'operator_id', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(operator_id) > 64)},
    {column_name: 'country_code', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(country_code) > 64)}
], recursive := true)
FROM rail_dim_route
UNION ALL
SELECT 'dim_station' AS table_name, unnest([
    {column_name: 'station_key', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE station_key IS NULL
        OR station_key IN (SELECT station_key FROM rail_dim_station GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'stop_id', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(stop_id) > 128)},
    {column_name: 'station_name', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(station_name) > 256)},
    {column_name: 'country_code', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(country_code) > 64)}
], recursive := true)
FROM rail_dim_station
UNION ALL
SELECT 'dim_time' AS table_name, unnest([
    {column_name: 'time_key', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE time_key IS NULL
        OR time_key IN (SELECT time_key FROM rail_dim_time GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'time_value', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE time_value IS NULL
        OR time_value IN (SELECT time_value FROM rail_dim_time GROUP BY 1 HAVING count(*) > 1))}
], recursive := true)
FROM rail_dim_time
UNION ALL
SELECT 'dim_date' AS table_name, unnest([
    {column_name: 'date_key', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE date_key IS NULL
        OR date_key IN (SELECT date_key FROM rail_dim_date GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'date_value', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE date_value IS NULL
        OR date_value IN (SELECT date_value FROM rail_dim_date GROUP BY 1 HAVING count(*) > 1))}
], recursive := true)
FROM rail_dim_date
UNION ALL
SELECT 'fact_trip_segment' AS table_name, unnest([
    {column_name: 'fact_trip_key', rule: 'unique', checked: count(*), violations:
        count(*) FILTER (WHERE fact_trip_key IS NULL
        OR fact_trip_key IN (SELECT fact_trip_key FROM rail_mart_load GROUP BY 1 HAVING count(*) > 1))},
    {column_name: 'trip_business_id', rule: 'width', checked: count(*), violations:
        count(*) FILTER (WHERE length(trip_business_id) > 128)},
    {column_name: 'country_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE country_key NOT IN (SELECT country_key FROM rail_dim_country))},
    {column_name: 'country_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE country_key IS NULL)},
    {column_name: 'operator_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE operator_key NOT IN (SELECT operator_key FROM rail_dim_operator))},
    {column_name: 'operator_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE operator_key IS NULL)},
    {column_name: 'route_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE route_key NOT IN (SELECT route_key FROM rail_dim_route))},
    {column_name: 'route_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE route_key IS NULL)},
    {column_name: 'departure_station_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE departure_station_key NOT IN (SELECT station_key FROM rail_dim_station))},
    {column_name: 'departure_station_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE departure_station_key IS NULL)},
    {column_name: 'arrival_station_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE arrival_station_key NOT IN (SELECT station_key FROM rail_dim_station))},
    {column_name: 'arrival_station_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE arrival_station_key IS NULL)},
    {column_name: 'departure_time_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE departure_time_key NOT IN (SELECT time_key FROM rail_dim_time))},
    {column_name: 'departure_time_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE departure_time_key IS NULL)},
    {column_name: 'arrival_time_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE arrival_time_key NOT IN (SELECT time_key FROM rail_dim_time))},
    {column_name: 'arrival_time_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE arrival_time_key IS NULL)},
    {column_name: 'date_key', rule: 'foreign_key', checked: count(*), violations:
        count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM rail_dim_date))},
    {column_name: 'date_key', rule: 'unmatched', checked: count(*), violations:
        count(*) FILTER (WHERE date_key IS NULL)}
], recursive := true)
FROM rail_mart_load
