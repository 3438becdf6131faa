SELECT DISTINCT strftime(service_date, '%Y%m%d')::INTEGER AS date_key, service_date AS date_value,
    year(service_date)::INTEGER AS year, month(service_date)::INTEGER AS month, day(service_date)::INTEGER AS day
FROM rail_links WHERE service_date IS NOT NULL
