WITH parsed AS (
    SELECT *, TRY_CAST(regexp_extract(trim(stop_sequence, ' '), '^(-?[0-9]+)([.,][0-9]+)?$', 1) AS INTEGER) AS place,
        CASE WHEN regexp_full_match(trim(arrival_time, ' '), '[0-9]{1,3}:[0-5]?[0-9](:[0-5]?[0-9])?')
            THEN split_part(arrival_time, ':', 1)::INTEGER * 3600 + split_part(arrival_time, ':', 2)::INTEGER * 60
                + split_part(trim(arrival_time, ' ') || ':0', ':', 3)::INTEGER END AS a,
        CASE WHEN regexp_full_match(trim(departure_time, ' '), '[0-9]{1,3}:[0-5]?[0-9](:[0-5]?[0-9])?')
            THEN split_part(departure_time, ':', 1)::INTEGER * 3600 + split_part(departure_time, ':', 2)::INTEGER * 60
                + split_part(trim(departure_time, ' ') || ':0', ':', 3)::INTEGER END AS d
    FROM gtfs_stop_times
)
SELECT feed_id, trip_id, place AS stop_sequence, CASE WHEN trim(stop_id, ' ') <> '' THEN stop_id END AS stop_id,
    coalesce(printf('%02d:%02d:%02d', a // 3600 % 24, a // 60 % 60, a % 60), nullif(trim(arrival_time, ' '), ''))
        AS arrival_time,
    coalesce(printf('%02d:%02d:%02d', d // 3600 % 24, d // 60 % 60, d % 60), nullif(trim(departure_time, ' '), ''))
        AS departure_time,
    a AS arrival_seconds, d AS departure_seconds
FROM parsed WHERE trip_id IS NOT NULL AND place IS NOT NULL
