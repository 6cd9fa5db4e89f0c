SELECT fields[1] AS word, line_id, vector
FROM (
    SELECT line_id, regexp_extract_all(line, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS fields,
           [try_cast(field AS FLOAT) FOR field IN fields[2:]
            IF regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND isfinite(try_cast(field AS FLOAT))] AS vector
    FROM vector_lines
)
WHERE len(fields) = 101 AND len(vector) = 100
QUALIFY line_id = max(line_id) OVER (PARTITION BY word)
