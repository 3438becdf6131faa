SELECT DISTINCT line AS url FROM list_lines WHERE kind = 'ignore_list' AND line <> '' AND line NOT LIKE '#%'
