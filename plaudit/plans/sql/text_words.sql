-- Every text of a post with its number of words and its normalised form.
SELECT text,
       len(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INTEGER AS word_count,
       trim(regexp_replace(lower(text), '[[:punct:]\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS normalised
FROM (SELECT text FROM reviews UNION SELECT text FROM tips UNION SELECT record ->> 'text' FROM dump_objects)
