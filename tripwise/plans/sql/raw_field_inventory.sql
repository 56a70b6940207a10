WITH m AS (
    SELECT DISTINCT "partition", "offset", value FROM trip_messages
),
o AS (
    SELECT "partition", "offset", value FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM m)
    WHERE json_type(jv) = 'OBJECT'
),
k AS (
    SELECT DISTINCT "partition", "offset", field,
           CASE json_type(value, '$."' || replace(field, '"', '\"') || '"')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM (SELECT "partition", "offset", value, unnest(json_keys(value)) AS field FROM o)
)
SELECT field, json_type, count(*) AS messages FROM k GROUP BY field, json_type
