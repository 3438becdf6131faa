SELECT least(departure_pays, arrival_pays) AS country_a, greatest(departure_pays, arrival_pays) AS country_b,
    count(*) FILTER (WHERE type_transport = 'train') AS train_links,
    count(*) FILTER (WHERE is_night) AS night_links,
    count(*) FILTER (WHERE type_transport = 'avion') AS air_links,
    avg(co2_kg) FILTER (WHERE type_transport = 'train') AS train_co2_kg,
    avg(co2_kg) FILTER (WHERE type_transport = 'avion') AS air_co2_kg,
    train_links / count(*) AS rail_share
FROM detailed_trajets WHERE departure_pays IS NOT NULL AND arrival_pays IS NOT NULL GROUP BY 1, 2
