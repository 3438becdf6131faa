SELECT *, upper(country_code) AS country,
    nullif(nullif(trim(url_latest, ' '), ''), 'nan') AS latest,
    nullif(nullif(trim(url_direct, ' '), ''), 'nan') AS direct,
    coalesce(latest, direct) AS url
FROM feed_catalog
