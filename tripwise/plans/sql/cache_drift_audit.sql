WITH c AS (
    SELECT metric_key, value, jv, timezone('UTC', expires_at) AS expires_at, coalesce(json_type(jv) = 'OBJECT', false) AS decoded
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM cache_entries)
),
a AS (SELECT max(timezone('UTC', expires_at)) - INTERVAL 86400 SECOND AS as_of FROM cache_entries),
cached AS (
    SELECT c.metric_key, CAST(trunc(CASE WHEN json_type(jv, '$.trip_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(jv, '$.trip_count') AS DOUBLE)
                WHEN json_type(jv, '$.trip_count') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.trip_count'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(json_extract_string(jv, '$.trip_count')) AS DOUBLE) END) AS BIGINT) AS cache_trip_count,
           CASE WHEN json_type(jv, '$.total_revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(jv, '$.total_revenue') AS DOUBLE)
                WHEN json_type(jv, '$.total_revenue') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.total_revenue'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(json_extract_string(jv, '$.total_revenue')) AS DOUBLE) END AS cache_revenue
    FROM c, a WHERE c.decoded AND (c.expires_at IS NULL OR a.as_of <= c.expires_at)
)
SELECT coalesce(k.metric_key, t.metric_key) AS metric_key,
       k.metric_key IS NOT NULL AS in_cache,
       t.metric_key IS NOT NULL AS in_table,
       k.cache_trip_count, CAST(t.trip_count AS BIGINT) AS table_trip_count,
       k.cache_revenue, t.total_revenue AS table_revenue,
       CAST(t.trip_count AS BIGINT) - k.cache_trip_count AS trip_count_diff,
       t.total_revenue - k.cache_revenue AS revenue_diff
FROM cached k FULL OUTER JOIN metric_totals t ON k.metric_key = t.metric_key
