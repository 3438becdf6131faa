SELECT row_number() OVER (ORDER BY vehicule_id, departure_station_id, arrival_station_id) AS trajet_id,
    * EXCLUDE (source, trip_id)
FROM (
    SELECT * FROM keyed_trips
    QUALIFY row_number() OVER (
        PARTITION BY vehicule_id, departure_station_id, arrival_station_id ORDER BY distance_km, co2_kg, is_night
    ) = 1
)
