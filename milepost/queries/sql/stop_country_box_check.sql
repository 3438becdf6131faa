SELECT feed_id, stop_id, country,
    CASE WHEN south IS NULL OR (lat BETWEEN south - 0.5 AND north + 0.5 AND lon BETWEEN west - 0.5 AND east + 0.5)
        THEN country END AS checked_country
FROM stops_resolved LEFT JOIN (VALUES
    ('AT', 46.2, 49.3, 9.3, 17.5), ('BE', 49.4, 51.7, 2.4, 6.5), ('CH', 45.7, 47.9, 5.8, 10.6),
    ('CZ', 48.5, 51.2, 12.0, 18.9), ('DE', 47.1, 55.2, 5.6, 15.6), ('DK', 54.3, 57.9, 8.0, 15.3),
    ('ES', 35.8, 43.9, -9.7, 4.6), ('FI', 59.3, 70.3, 19.0, 32.1), ('FR', 41.0, 51.7, -5.6, 9.9),
    ('GB', 49.7, 59.6, -8.8, 2.2), ('IE', 51.3, 55.5, -10.6, -5.4), ('IT', 36.3, 47.2, 6.4, 19.2),
    ('NL', 50.7, 53.7, 3.2, 7.3), ('NO', 57.6, 71.6, 4.0, 31.5), ('PL', 49.0, 55.2, 14.0, 24.3),
    ('PT', 36.8, 42.2, -9.6, -6.2), ('SE', 55.0, 69.2, 10.4, 24.8)
) boxes (country, south, north, west, east) USING (country)
