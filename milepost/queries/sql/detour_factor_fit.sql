WITH fitted AS (
    SELECT *, sum(distance_km * direct_km) OVER alike / sum(direct_km * direct_km) OVER alike AS slope
    FROM located_trips
    WHERE transport_type = 'train' AND direct_km >= 1 AND distance_km BETWEEN direct_km AND 3 * direct_km
    WINDOW alike AS (PARTITION BY train_type)
)
SELECT train_type, count(*) AS examples, min(slope) AS factor,
    round(sqrt(avg(pow(distance_km - slope * direct_km, 2))), 2) AS rmse_km,
    round(sqrt(avg(pow(distance_km - 1.3 * direct_km, 2))), 2) AS default_rmse_km
FROM fitted GROUP BY train_type
