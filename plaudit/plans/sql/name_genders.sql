-- Every display name with its lookup key and its gender.
SELECT keyed.name, name_key, coalesce(gender, 2) AS gender
FROM (
    SELECT name,
           regexp_extract_all(lower(name), '[^.\pZ\t-\r\x1c-\x1f\x85]+') AS words,
           list_transform(words, lambda word: length(word)) AS lengths,
           coalesce(words[list_position(lengths, list_max(lengths))], '') AS name_key
    FROM (SELECT name FROM users UNION SELECT record ->> 'name' FROM dump_objects)
) AS keyed
LEFT JOIN name_dictionary ON name_dictionary.name = name_key
