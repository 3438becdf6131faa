WITH parts AS (
    SELECT DISTINCT time_value,
        time_value[1:2]::INTEGER AS hour, time_value[4:5]::INTEGER AS minute, time_value[7:8]::INTEGER AS second
    FROM (SELECT unnest([departure_time, arrival_time]) AS time_value FROM rail_links)
    WHERE regexp_full_match(time_value, '[0-2][0-9]:[0-5][0-9]:[0-5][0-9]')
)
SELECT 3600 * hour + 60 * minute + second AS time_key, *, hour >= 20 OR hour < 6 AS is_night FROM parts
