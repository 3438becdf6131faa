SELECT kind, file_id, generate_subscripts(lines, 1) AS line_no, trim(unnest(lines), ' ') AS line
FROM (
    SELECT kind, file_id, regexp_split_to_array(ltrim(decode(content), chr(65279)), '\r?\n') AS lines
    FROM source_files WHERE kind IN ('input_list', 'ignore_list')
)
