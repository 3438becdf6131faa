WITH parsed AS (
    SELECT *, upper(trim(ident, ' ')) AS icao_code, latitude_deg AS y, longitude_deg AS x,
        CASE WHEN regexp_full_match(trim(y, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(y, ',', '.')::DOUBLE END AS lat,
        CASE WHEN regexp_full_match(trim(x, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(x, ',', '.')::DOUBLE END AS lon
    FROM airports
)
SELECT icao_code, CASE WHEN trim(name, ' ') <> '' THEN name ELSE icao_code END AS airport_name, lat, lon,
    iso_country AS country
FROM parsed WHERE length(icao_code) = 4 AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao_code ORDER BY name, latitude_deg, longitude_deg, iso_country) = 1
