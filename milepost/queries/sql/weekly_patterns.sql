SELECT *,
    CASE WHEN regexp_full_match(trim(start_date, ' '), '[0-9]{8}') THEN try_strptime(trim(start_date, ' '), '%Y%m%d')::DATE END
        AS first_day,
    CASE WHEN regexp_full_match(trim(end_date, ' '), '[0-9]{8}') THEN try_strptime(trim(end_date, ' '), '%Y%m%d')::DATE END
        AS final_day
FROM gtfs_calendar WHERE service_id IS NOT NULL
