SELECT feed_id, service_id, exception_type,
    CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{8}') THEN try_strptime(trim(date, ' '), '%Y%m%d')::DATE END
        AS on_day
FROM gtfs_calendar_dates WHERE service_id IS NOT NULL
