SELECT kind, field_name,
       CASE WHEN count(DISTINCT type) = 1 THEN min(type)
            WHEN bool_and(type IN ('long', 'double')) THEN 'double'
            ELSE 'string'
       END AS field_type,
       count(*) AS present_count, count(type) AS non_null_count
FROM (
    SELECT kind, field.key AS field_name,
           CASE WHEN field.type LIKE '%BIGINT' AND try_cast(field.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'long'
                WHEN field.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type = 'OBJECT' THEN 'struct'
                WHEN field.type <> 'NULL' THEN lower(field.type)
           END AS type
    FROM dump_objects, json_each(record) AS field
)
GROUP BY kind, field_name
