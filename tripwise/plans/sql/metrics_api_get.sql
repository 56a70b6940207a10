WITH c AS (
    SELECT metric_key, value, jv, timezone('UTC', expires_at) AS expires_at, coalesce(json_type(jv) = 'OBJECT', false) AS decoded
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM cache_entries)
),
a AS (SELECT max(timezone('UTC', expires_at)) - INTERVAL 86400 SECOND AS as_of FROM cache_entries),
req AS (SELECT DISTINCT entity_type || ':' || entity_id AS metric_key FROM metric_totals)
SELECT c.metric_key,
       CAST(trunc(CASE WHEN json_type(jv, '$.trip_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(jv, '$.trip_count') AS DOUBLE)
                WHEN json_type(jv, '$.trip_count') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.trip_count'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(json_extract_string(jv, '$.trip_count')) AS DOUBLE) END) AS BIGINT) AS trip_count,
       CASE WHEN json_type(jv, '$.avg_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(jv, '$.avg_duration') AS DOUBLE)
                WHEN json_type(jv, '$.avg_duration') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.avg_duration'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(json_extract_string(jv, '$.avg_duration')) AS DOUBLE) END AS avg_duration,
       CASE WHEN json_type(jv, '$.total_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(jv, '$.total_distance') AS DOUBLE)
                WHEN json_type(jv, '$.total_distance') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.total_distance'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(json_extract_string(jv, '$.total_distance')) AS DOUBLE) END AS total_distance,
       CASE WHEN json_type(jv, '$.total_revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(jv, '$.total_revenue') AS DOUBLE)
                WHEN json_type(jv, '$.total_revenue') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.total_revenue'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(json_extract_string(jv, '$.total_revenue')) AS DOUBLE) END AS total_revenue
FROM c, a
WHERE c.decoded AND (c.expires_at IS NULL OR a.as_of <= c.expires_at)
  AND c.metric_key IN (SELECT metric_key FROM req)
