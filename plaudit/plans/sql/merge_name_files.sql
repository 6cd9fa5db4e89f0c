SELECT right(file_name, 3) AS extension, file_name, split_part(line, ',', 1) AS name,
       split_part(line, ',', 2) AS gender, split_part(line, ',', 3)::BIGINT AS total
FROM name_lines
WHERE right(file_name, 4) IN ('.txt', '.csv') AND regexp_full_match(line, '[^,]+,[FM],[0-9]{1,9}')
