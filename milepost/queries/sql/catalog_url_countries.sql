WITH urls AS (
    SELECT row_no, upper(trim(country_code, ' ')) AS code, unnest([latest, direct]) AS address FROM catalog_entries
)
SELECT kind, lookup, arg_min(code, row_no) AS country, min(row_no) AS row_no, count(DISTINCT code) AS countries
FROM (
    SELECT *, 'url' AS kind, address AS lookup FROM urls
    UNION ALL
    SELECT *, 'file_name', string_split(regexp_extract(address, '^[^?#]*'), '/')[-1] FROM urls
)
WHERE code <> '' AND lookup <> '' GROUP BY kind, lookup
