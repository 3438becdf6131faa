WITH european AS (
    SELECT * FROM airports_clean
    WHERE country IN ('AT', 'BE', 'BG', 'CH', 'CY', 'CZ', 'DE', 'DK', 'EE', 'ES', 'FI', 'FR', 'GB', 'GR', 'HR', 'HU',
        'IE', 'IS', 'IT', 'LI', 'LT', 'LU', 'LV', 'MT', 'NL', 'NO', 'PL', 'PT', 'RO', 'SE', 'SI', 'SK')
)
SELECT DISTINCT flight_id, first_seen, icao_operator AS specificite,
    d.icao_code AS departure_stop_id, d.airport_name AS departure_station, d.lat AS departure_lat,
    d.lon AS departure_lon, d.country AS departure_country,
    a.icao_code AS arrival_stop_id, a.airport_name AS arrival_station, a.lat AS arrival_lat,
    a.lon AS arrival_lon, a.country AS arrival_country
FROM flights
JOIN european d ON d.icao_code = upper(trim(adep, ' '))
JOIN european a ON a.icao_code = upper(trim(ades, ' '))
WHERE trim(icao_operator, ' ') <> '' AND regexp_full_match(icao_aircraft_class, '[Ll][0-9][JT]')
