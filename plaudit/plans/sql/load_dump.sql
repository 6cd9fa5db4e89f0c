WITH declared(kind, field) AS (
    SELECT 'review', unnest(['review_id', 'user_id', 'business_id', 'date', 'stars', 'text'])
    UNION ALL SELECT 'tip', unnest(['user_id', 'business_id', 'date', 'text'])
    UNION ALL SELECT 'user', unnest(['user_id', 'name', 'member_since'])
    UNION ALL SELECT 'business', unnest(['business_id', 'state'])
),
field_values AS (
    SELECT line_id, field, record ->> field AS value, json_type(record, '$.' || field) AS type,
           CASE WHEN field NOT IN ('review_id', 'stars') THEN type = 'VARCHAR'
                WHEN try_cast(value AS BIGINT) IS NULL THEN FALSE
                WHEN field = 'stars' AND type = 'DOUBLE' THEN value::DOUBLE = floor(value::DOUBLE)
                ELSE type IN ('BIGINT', 'UBIGINT')
           END AS well_typed
    FROM dump_objects JOIN declared USING (kind)
    WHERE value IS NOT NULL
),
records AS (
    SELECT line_id, bool_and(well_typed) AS well_typed, map_from_entries(list((field, value))) AS fields
    FROM field_values
    GROUP BY line_id
),
judged AS (
    SELECT line_id, kind,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN kind NOT IN ('review', 'tip', 'user', 'business') THEN 'unknown_kind'
                WHEN record IS NULL THEN 'malformed'
                WHEN NOT well_typed THEN 'wrong_type'
                WHEN kind <> 'tip' AND fields[kind || '_id'] IS NULL THEN 'no_id'
                ELSE 'ok'
           END AS status,
           CASE WHEN status = 'ok' THEN fields END AS kept
    FROM dump_objects LEFT JOIN records USING (line_id)
)
SELECT line_id, kind, status, kept['review_id']::BIGINT AS review_id, kept['user_id'] AS user_id,
       kept['business_id'] AS business_id, kept['date'] AS date, kept['stars']::BIGINT AS stars, kept['text'] AS text,
       kept['name'] AS name, kept['member_since'] AS member_since, kept['state'] AS state
FROM judged
