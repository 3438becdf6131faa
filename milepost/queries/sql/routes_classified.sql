WITH typed AS (
    SELECT *, TRY_CAST(regexp_extract(trim(route_type, ' '), '^(-?[0-9]+)([.,][0-9]+)?$', 1) AS INTEGER) AS code,
        concat_ws(' ', route_short_name, route_long_name, route_desc) AS title, lower(title) AS low,
        code = 2 OR code BETWEEN 100 AND 117 AS train
    FROM kept_routes
)
SELECT feed_id, route_id, CASE WHEN train THEN 'train' ELSE 'avion' END AS transport_type,
    CASE WHEN train THEN code END AS train_type,
    CASE WHEN NOT train THEN coalesce(nullif(trim(title, ' '), ''), 'Avion')
        WHEN low LIKE '%tgv%' THEN 'TGV'
        WHEN low LIKE '%rer%' THEN 'RER'
        WHEN low LIKE '%intercite%' THEN 'Intercite'
        WHEN low LIKE '%intercity%' THEN 'Intercity'
        WHEN low LIKE '%ter%' THEN 'TER'
        WHEN low LIKE '%ice%' THEN 'ICE'
        WHEN low LIKE '%thaly%' THEN 'Thalys'
        WHEN low LIKE '%eurostar%' THEN 'Eurostar'
        WHEN low LIKE '%night%' OR low LIKE '%nuit%' THEN 'Night'
        ELSE coalesce(nullif(trim(title, ' '), ''), 'Train') END AS specificite,
    train AND (code = 105 OR regexp_matches(low, 'night|nuit|noct|sleeper|sleeping|couchette')) AS is_night,
    CASE WHEN regexp_full_match(trim(distance, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(distance, ',', '.')::DOUBLE END
        AS distance_km,
    CASE WHEN regexp_full_match(trim(emissions, ' '), '-?[0-9]+([.,][0-9]+)?') THEN replace(emissions, ',', '.')::DOUBLE END
        AS co2_kg
FROM typed WHERE train OR code BETWEEN 1100 AND 1107
