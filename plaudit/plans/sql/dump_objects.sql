-- Each dump line, and again as `record` if it is exactly one JSON object. DuckDB lets trailing commas and NaN pass.
SELECT *,
       CASE WHEN NOT json_valid(line) THEN NULL
            WHEN regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN NULL
            WHEN json_type(line) = 'OBJECT' THEN line
       END AS record
FROM dump_lines
